SELECT cust_cc_no, year, month,
       concat_ws(' ', first_name, middle_name, last_name) AS customer_name,
       full_street_address AS address_line,
       coalesce(cust_city, '') || ', ' || coalesce(cust_state, '') || ' ' || coalesce(cust_zip, '') AS city_line,
       coalesce(branch_city, '') || ', ' || coalesce(branch_state, '') || ' ' || coalesce(branch_zip, '') AS branch_line,
       'Account# ' || array_to_string(list_transform(range(0, length(cust_cc_no), 4), lambda i: substr(cust_cc_no, i + 1, 4)), ' ') AS account_line,
       strftime(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1), '%B') || ', ' || year AS period_line,
       '$' || CAST(CAST(payment_due AS DECIMAL(30,2)) AS VARCHAR) AS amount_due
FROM (
  SELECT cust_cc_no, year, month, payment_due, first_name, middle_name, last_name, full_street_address, cust_city, cust_state, cust_zip, branch_city, branch_state, branch_zip
  FROM (
    SELECT t.cust_cc_no, substr(t.timeid, 1, 4) AS year, substr(t.timeid, 5, 2) AS month,
           CAST(sum(CAST(t.transaction_value AS DECIMAL(30,2))) OVER g AS DOUBLE) AS payment_due,
           row_number() OVER (PARTITION BY t.cust_cc_no, substr(t.timeid, 1, 6) ORDER BY t.timeid, t.transaction_id) AS rn,
           c.first_name, c.middle_name, c.last_name, c.full_street_address, c.cust_city, c.cust_state, c.cust_zip,
           b.branch_city, b.branch_state, b.branch_zip
    FROM transactions t JOIN customers c ON t.cust_ssn = c.ssn JOIN branches b ON t.branch_code = b.branch_code
    WHERE t.cust_cc_no IS NOT NULL AND t.timeid IS NOT NULL
    WINDOW g AS (PARTITION BY t.cust_cc_no, substr(t.timeid, 1, 6))
  ) WHERE rn = 1
)
