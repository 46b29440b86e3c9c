SELECT first_name, middle_name, last_name, cust_phone, cust_email, full_street_address, cust_city, cust_state, cust_zip, cust_country, ssn
FROM edited_customers WHERE ssn IN (SELECT ssn FROM customer_edits WHERE ssn IS NOT NULL)
