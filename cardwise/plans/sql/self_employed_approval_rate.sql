SELECT count(*) FILTER (WHERE Self_Employed = 'Yes') AS applicants,
       count(*) FILTER (WHERE Self_Employed = 'Yes' AND Application_Status = 'Y') AS approved,
       CASE WHEN count(*) FILTER (WHERE Self_Employed = 'Yes') > 0 THEN CAST(round(CAST(100 * count(*) FILTER (WHERE Self_Employed = 'Yes' AND Application_Status = 'Y') AS DECIMAL(38,10)) / count(*) FILTER (WHERE Self_Employed = 'Yes'), 2) AS DOUBLE) END AS approval_rate_pct
FROM loan_applications
