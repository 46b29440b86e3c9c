SELECT application_status, self_employed, applications,
       CAST(round(CAST(100 * applications AS DECIMAL(38,10)) / sum(applications) OVER (PARTITION BY self_employed), 1) AS DOUBLE) AS pct_of_employment,
       CAST(round(CAST(100 * applications AS DECIMAL(38,10)) / sum(applications) OVER (PARTITION BY application_status), 1) AS DOUBLE) AS pct_of_status
FROM (
SELECT s.application_status, e.self_employed, coalesce(n.applications, 0) AS applications
FROM (SELECT DISTINCT Application_Status AS application_status FROM loan_applications WHERE Application_Status IS NOT NULL AND Self_Employed IS NOT NULL) s
CROSS JOIN (SELECT DISTINCT Self_Employed AS self_employed FROM loan_applications WHERE Application_Status IS NOT NULL AND Self_Employed IS NOT NULL) e
LEFT JOIN (SELECT Application_Status AS application_status, Self_Employed AS self_employed, count(*) AS applications
           FROM loan_applications GROUP BY 1, 2) n USING (application_status, self_employed))
