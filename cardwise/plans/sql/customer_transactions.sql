SELECT c.ssn, concat_ws(' ', c.first_name, c.middle_name, c.last_name) AS full_name, t.transaction_id, t.transaction_value
FROM transactions t JOIN customers c ON t.cust_ssn = c.ssn
