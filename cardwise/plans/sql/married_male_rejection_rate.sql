SELECT count(*) FILTER (WHERE Married = 'Yes' AND Gender = 'Male') AS applicants,
       count(*) FILTER (WHERE Married = 'Yes' AND Gender = 'Male' AND Application_Status = 'N') AS rejected,
       CASE WHEN count(*) FILTER (WHERE Married = 'Yes' AND Gender = 'Male') > 0 THEN CAST(round(CAST(100 * count(*) FILTER (WHERE Married = 'Yes' AND Gender = 'Male' AND Application_Status = 'N') AS DECIMAL(38,10)) / count(*) FILTER (WHERE Married = 'Yes' AND Gender = 'Male'), 2) AS DOUBLE) END AS rejection_rate_pct
FROM loan_applications
