SELECT 'customers' AS table_name, CAST(ssn AS BIGINT) AS key_value, count(*) AS record_count FROM conf_c GROUP BY ssn HAVING ssn IS NULL OR count(*) > 1
UNION ALL SELECT 'branches', CAST(branch_code AS BIGINT), count(*) FROM conf_b GROUP BY branch_code HAVING branch_code IS NULL OR count(*) > 1
UNION ALL SELECT 'transactions', CAST(transaction_id AS BIGINT), count(*) FROM conf_t GROUP BY transaction_id HAVING transaction_id IS NULL OR count(*) > 1
