SELECT transaction_id, 'cust_ssn' AS column_name, cust_ssn AS missing_value FROM conf_t
WHERE cust_ssn IS NOT NULL AND cust_ssn NOT IN (SELECT ssn FROM conf_c WHERE ssn IS NOT NULL)
UNION ALL
SELECT transaction_id, 'branch_code', branch_code FROM conf_t
WHERE branch_code IS NOT NULL AND branch_code NOT IN (SELECT branch_code FROM conf_b WHERE branch_code IS NOT NULL)
