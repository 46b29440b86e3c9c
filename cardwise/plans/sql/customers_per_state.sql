SELECT cust_state, count(*) AS customer_count FROM customers WHERE cust_state IS NOT NULL GROUP BY cust_state
