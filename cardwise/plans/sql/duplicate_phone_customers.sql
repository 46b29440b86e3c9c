SELECT cust_phone, ssn, count(*) OVER (PARTITION BY cust_phone) AS customers_on_phone FROM customers
WHERE cust_phone IS NOT NULL QUALIFY customers_on_phone > 1
