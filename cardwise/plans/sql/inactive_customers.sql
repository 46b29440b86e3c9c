SELECT ssn, first_name, last_name, cust_state FROM customers
WHERE ssn NOT IN (SELECT cust_ssn FROM transactions WHERE cust_ssn IS NOT NULL)
