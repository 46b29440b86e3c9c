SELECT DISTINCT t.cust_cc_no, substr(t.timeid, 1, 4) AS year, substr(t.timeid, 5, 2) AS month,
       strftime(make_date(CAST(substr(t.timeid, 1, 4) AS INTEGER), CAST(substr(t.timeid, 5, 2) AS INTEGER), 1) + INTERVAL 35 DAY, '%Y/%m/%d') AS due_date
FROM transactions t JOIN customers c ON t.cust_ssn = c.ssn JOIN branches b ON t.branch_code = b.branch_code
WHERE t.cust_cc_no IS NOT NULL AND t.timeid IS NOT NULL
