SELECT table_name, rule, count(*) AS rows, CAST(sum(record_count) AS BIGINT) AS records FROM (
  SELECT 'customers' AS table_name, 'null_key' AS rule, 1 AS record_count FROM conf_c WHERE ssn IS NULL
  UNION ALL SELECT 'branches', 'null_key', 1 FROM conf_b WHERE branch_code IS NULL
  UNION ALL SELECT 'transactions', 'null_key', 1 FROM conf_t WHERE transaction_id IS NULL
  UNION ALL SELECT 'customers', 'conflicting_key', 1 FROM conf_c
    WHERE ssn IN (SELECT ssn FROM dist_c WHERE ssn IS NOT NULL GROUP BY ssn HAVING count(*) > 1)
  UNION ALL SELECT 'branches', 'conflicting_key', 1 FROM conf_b
    WHERE branch_code IN (SELECT branch_code FROM dist_b WHERE branch_code IS NOT NULL GROUP BY branch_code HAVING count(*) > 1)
  UNION ALL SELECT 'transactions', 'conflicting_key', 1 FROM conf_t
    WHERE transaction_id IN (SELECT transaction_id FROM dist_t WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
  UNION ALL SELECT 'customers', 'width:' || c, records FROM (
    SELECT records, unnest([
      CASE WHEN length(first_name) > 50 THEN 'first_name' END, CASE WHEN length(middle_name) > 50 THEN 'middle_name' END,
      CASE WHEN length(last_name) > 50 THEN 'last_name' END, CASE WHEN length(credit_card_no) > 16 THEN 'credit_card_no' END,
      CASE WHEN length(full_street_address) > 50 THEN 'full_street_address' END, CASE WHEN length(cust_city) > 50 THEN 'cust_city' END,
      CASE WHEN length(cust_state) > 2 THEN 'cust_state' END, CASE WHEN length(cust_country) > 50 THEN 'cust_country' END,
      CASE WHEN length(cust_zip) > 5 THEN 'cust_zip' END, CASE WHEN length(cust_phone) > 15 THEN 'cust_phone' END,
      CASE WHEN length(cust_email) > 50 THEN 'cust_email' END]) AS c
    FROM dist_c WHERE ssn IN (SELECT ssn FROM single_c)) WHERE c IS NOT NULL
  UNION ALL SELECT 'branches', 'width:' || c, records FROM (
    SELECT records, unnest([
      CASE WHEN length(branch_name) > 50 THEN 'branch_name' END, CASE WHEN length(branch_street) > 50 THEN 'branch_street' END,
      CASE WHEN length(branch_city) > 50 THEN 'branch_city' END, CASE WHEN length(branch_state) > 2 THEN 'branch_state' END,
      CASE WHEN length(branch_zip) > 5 THEN 'branch_zip' END, CASE WHEN length(branch_phone) > 15 THEN 'branch_phone' END]) AS c
    FROM dist_b WHERE branch_code IN (SELECT branch_code FROM single_b)) WHERE c IS NOT NULL
  UNION ALL SELECT 'transactions', 'width:' || c, records FROM (
    SELECT records, unnest([
      CASE WHEN length(cust_cc_no) > 16 THEN 'cust_cc_no' END, CASE WHEN length(timeid) > 8 THEN 'timeid' END,
      CASE WHEN length(transaction_type) > 50 THEN 'transaction_type' END]) AS c
    FROM dist_t WHERE transaction_id IN (SELECT transaction_id FROM single_t)) WHERE c IS NOT NULL
  UNION ALL SELECT 'transactions', 'foreign_key:' || c, records FROM (
    SELECT records, unnest([
      CASE WHEN cust_ssn IS NOT NULL AND cust_ssn NOT IN (SELECT ssn FROM loaded_c) THEN 'cust_ssn' END,
      CASE WHEN branch_code IS NOT NULL AND branch_code NOT IN (SELECT branch_code FROM loaded_b) THEN 'branch_code' END]) AS c
    FROM dist_t WHERE transaction_id IN (SELECT transaction_id FROM single_t)
      AND coalesce(length(cust_cc_no) <= 16, true) AND coalesce(length(timeid) <= 8, true)
      AND coalesce(length(transaction_type) <= 50, true)) WHERE c IS NOT NULL
) GROUP BY 1, 2
