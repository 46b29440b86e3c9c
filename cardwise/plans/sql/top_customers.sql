SELECT * FROM (
SELECT c.ssn, concat_ws(' ', c.first_name, c.middle_name, c.last_name) AS full_name,
       count(*) AS transaction_count, CAST(sum(CAST(t.transaction_value AS DECIMAL(30,2))) AS DOUBLE) AS total_transaction_value
FROM transactions t JOIN customers c ON t.cust_ssn = c.ssn
GROUP BY c.ssn, c.first_name, c.middle_name, c.last_name)
ORDER BY total_transaction_value DESC NULLS LAST, ssn LIMIT 10
