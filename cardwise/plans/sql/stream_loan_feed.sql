SELECT * FROM loan_applications
WHERE Application_ID NOT IN (SELECT application_id FROM feed_rows WHERE application_id IS NOT NULL)
UNION ALL
SELECT application_id, application_status, credit_history, dependents, education, gender, income, married, property_area, self_employed
FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
      FROM feed_rows WHERE application_id IS NOT NULL)
WHERE rn = 1
