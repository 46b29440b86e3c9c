SELECT attribute, value, count(*) AS applications, count(*) FILTER (WHERE Application_Status = 'Y') AS approved,
       CAST(round(CAST(100 * count(*) FILTER (WHERE Application_Status = 'Y') AS DECIMAL(38,10)) / count(*), 2) AS DOUBLE) AS approval_rate_pct
FROM (
  SELECT 'Credit_History' AS attribute, CAST(Credit_History AS VARCHAR) AS value, Application_Status FROM loan_applications
  UNION ALL SELECT 'Dependents', Dependents, Application_Status FROM loan_applications
  UNION ALL SELECT 'Education', Education, Application_Status FROM loan_applications
  UNION ALL SELECT 'Income', Income, Application_Status FROM loan_applications
  UNION ALL SELECT 'Property_Area', Property_Area, Application_Status FROM loan_applications
) WHERE value IS NOT NULL GROUP BY 1, 2
