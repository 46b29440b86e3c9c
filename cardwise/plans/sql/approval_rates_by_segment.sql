SELECT Gender AS gender, Married AS married, Self_Employed AS self_employed, count(*) AS applications,
       count(*) FILTER (WHERE Application_Status = 'Y') AS approved,
       count(*) FILTER (WHERE Application_Status = 'N') AS rejected,
       CAST(round(CAST(100 * count(*) FILTER (WHERE Application_Status = 'Y') AS DECIMAL(38,10)) / count(*), 2) AS DOUBLE) AS approval_rate_pct
FROM loan_applications WHERE Gender IS NOT NULL AND Married IS NOT NULL AND Self_Employed IS NOT NULL GROUP BY 1, 2, 3
