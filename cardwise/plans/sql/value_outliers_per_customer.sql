SELECT t.transaction_id, t.cust_ssn, t.transaction_value, s.customer_mean, s.customer_stddev
FROM transactions t JOIN (
  SELECT cust_ssn, avg(transaction_value) AS customer_mean, stddev_pop(transaction_value) AS customer_stddev
  FROM transactions WHERE cust_ssn IS NOT NULL AND transaction_value IS NOT NULL GROUP BY cust_ssn HAVING count(*) >= 10
) s USING (cust_ssn)
WHERE t.transaction_value IS NOT NULL AND t.transaction_value > s.customer_mean + 3 * s.customer_stddev
