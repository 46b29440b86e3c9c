SELECT cust_cc_no, year, month, transaction_count, payment_due, first_name, middle_name, last_name, full_street_address,
       cust_city, cust_state, cust_zip, cust_country, branch_name, branch_street, branch_city, branch_state, branch_zip, branch_phone
FROM (
  SELECT t.cust_cc_no, substr(t.timeid, 1, 4) AS year, substr(t.timeid, 5, 2) AS month,
         count(*) OVER g AS transaction_count,
         CAST(sum(CAST(t.transaction_value AS DECIMAL(30,2))) OVER g AS DOUBLE) AS payment_due,
         row_number() OVER (PARTITION BY t.cust_cc_no, substr(t.timeid, 1, 6) ORDER BY t.timeid, t.transaction_id) AS rn,
         c.first_name, c.middle_name, c.last_name, c.full_street_address, c.cust_city, c.cust_state, c.cust_zip, c.cust_country,
         b.branch_name, b.branch_street, b.branch_city, b.branch_state, b.branch_zip, b.branch_phone
  FROM transactions t JOIN customers c ON t.cust_ssn = c.ssn JOIN branches b ON t.branch_code = b.branch_code
  WHERE t.cust_cc_no IS NOT NULL AND t.timeid IS NOT NULL
  WINDOW g AS (PARTITION BY t.cust_cc_no, substr(t.timeid, 1, 6))
) WHERE rn = 1
