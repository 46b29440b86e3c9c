SELECT c.cust_state, count(DISTINCT c.ssn) AS customer_count, count(DISTINCT t.cust_ssn) AS active_customers,
       count(t.cust_ssn) AS transaction_count,
       coalesce(CAST(sum(CAST(t.transaction_value AS DECIMAL(30,2))) AS DOUBLE), 0) AS total_value
FROM customers c LEFT JOIN transactions t ON t.cust_ssn = c.ssn
WHERE c.cust_state IS NOT NULL GROUP BY 1
