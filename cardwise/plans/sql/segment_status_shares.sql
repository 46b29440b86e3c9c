SELECT Application_Status AS application_status, count(*) AS applications,
       CAST(round(CAST(100 * count(*) AS DECIMAL(38,10)) / sum(count(*)) OVER (), 1) AS DOUBLE) AS share_pct
FROM loan_applications WHERE Self_Employed = 'Yes' AND Application_Status IS NOT NULL GROUP BY 1
