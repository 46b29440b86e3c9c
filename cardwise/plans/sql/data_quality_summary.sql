SELECT table_name, rule, CAST(sum(n) AS BIGINT) AS violations FROM (
  SELECT 'customers' AS table_name, 'primary_key' AS rule, count(*) AS n FROM conf_c
    WHERE ssn IS NULL OR ssn IN (SELECT ssn FROM conf_c GROUP BY ssn HAVING count(*) > 1)
  UNION ALL SELECT 'branches', 'primary_key', count(*) FROM conf_b
    WHERE branch_code IS NULL OR branch_code IN (SELECT branch_code FROM conf_b GROUP BY branch_code HAVING count(*) > 1)
  UNION ALL SELECT 'transactions', 'primary_key', count(*) FROM conf_t
    WHERE transaction_id IS NULL OR transaction_id IN (SELECT transaction_id FROM conf_t GROUP BY transaction_id HAVING count(*) > 1)
  UNION ALL SELECT 'transactions', 'foreign_key:cust_ssn', count(*) FROM conf_t
    WHERE cust_ssn IS NOT NULL AND cust_ssn NOT IN (SELECT ssn FROM conf_c WHERE ssn IS NOT NULL)
  UNION ALL SELECT 'transactions', 'foreign_key:branch_code', count(*) FROM conf_t
    WHERE branch_code IS NOT NULL AND branch_code NOT IN (SELECT branch_code FROM conf_b WHERE branch_code IS NOT NULL)
  UNION ALL SELECT table_name, 'width:' || column_name, count(*) FROM (
    SELECT 'customers' AS table_name, unnest([
      CASE WHEN length(first_name) > 50 THEN 'first_name' END, CASE WHEN length(middle_name) > 50 THEN 'middle_name' END,
      CASE WHEN length(last_name) > 50 THEN 'last_name' END, CASE WHEN length(credit_card_no) > 16 THEN 'credit_card_no' END,
      CASE WHEN length(full_street_address) > 50 THEN 'full_street_address' END, CASE WHEN length(cust_city) > 50 THEN 'cust_city' END,
      CASE WHEN length(cust_state) > 2 THEN 'cust_state' END, CASE WHEN length(cust_country) > 50 THEN 'cust_country' END,
      CASE WHEN length(cust_zip) > 5 THEN 'cust_zip' END, CASE WHEN length(cust_phone) > 15 THEN 'cust_phone' END,
      CASE WHEN length(cust_email) > 50 THEN 'cust_email' END]) AS column_name FROM conf_c
    UNION ALL SELECT 'branches', unnest([
      CASE WHEN length(branch_name) > 50 THEN 'branch_name' END, CASE WHEN length(branch_street) > 50 THEN 'branch_street' END,
      CASE WHEN length(branch_city) > 50 THEN 'branch_city' END, CASE WHEN length(branch_state) > 2 THEN 'branch_state' END,
      CASE WHEN length(branch_zip) > 5 THEN 'branch_zip' END, CASE WHEN length(branch_phone) > 15 THEN 'branch_phone' END]) FROM conf_b
    UNION ALL SELECT 'transactions', unnest([
      CASE WHEN length(cust_cc_no) > 16 THEN 'cust_cc_no' END, CASE WHEN length(timeid) > 8 THEN 'timeid' END,
      CASE WHEN length(transaction_type) > 50 THEN 'transaction_type' END]) FROM conf_t
  ) WHERE column_name IS NOT NULL GROUP BY 1, 2
  UNION ALL SELECT 'customers', 'format:' || field, count(*) FROM (
    SELECT 'cust_phone' AS field FROM customers WHERE NOT coalesce(length(regexp_replace(cust_phone, '[^0-9]', '', 'g')) = 10, false)
    UNION ALL SELECT 'cust_email' FROM customers WHERE NOT coalesce(regexp_full_match(cust_email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false)
    UNION ALL SELECT 'cust_state' FROM customers WHERE NOT coalesce(upper(cust_state) IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY'), false)
    UNION ALL SELECT 'cust_zip' FROM customers WHERE NOT coalesce(regexp_full_match(cust_zip, '[0-9]{5}'), false)
    UNION ALL SELECT 'first_name' FROM customers WHERE NOT coalesce(length(first_name) > 0, false)
    UNION ALL SELECT 'last_name' FROM customers WHERE NOT coalesce(length(last_name) > 0, false)
    UNION ALL SELECT 'full_street_address' FROM customers WHERE NOT coalesce(length(full_street_address) > 0, false)
    UNION ALL SELECT 'cust_city' FROM customers WHERE NOT coalesce(length(cust_city) > 0, false)
    UNION ALL SELECT 'cust_country' FROM customers WHERE NOT coalesce(length(cust_country) > 0, false)
  ) GROUP BY 1, 2
) GROUP BY 1, 2 HAVING sum(n) > 0
