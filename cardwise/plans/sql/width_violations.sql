SELECT table_name, key_value, column_name, CAST(length AS INTEGER) AS length FROM (
  SELECT 'customers' AS table_name, CAST(ssn AS BIGINT) AS key_value, unnest([
    {'c': 'first_name', 'v': first_name, 'w': 50}, {'c': 'middle_name', 'v': middle_name, 'w': 50},
    {'c': 'last_name', 'v': last_name, 'w': 50}, {'c': 'credit_card_no', 'v': credit_card_no, 'w': 16},
    {'c': 'full_street_address', 'v': full_street_address, 'w': 50}, {'c': 'cust_city', 'v': cust_city, 'w': 50},
    {'c': 'cust_state', 'v': cust_state, 'w': 2}, {'c': 'cust_country', 'v': cust_country, 'w': 50},
    {'c': 'cust_zip', 'v': cust_zip, 'w': 5}, {'c': 'cust_phone', 'v': cust_phone, 'w': 15},
    {'c': 'cust_email', 'v': cust_email, 'w': 50}]) AS x FROM conf_c
  UNION ALL
  SELECT 'branches', CAST(branch_code AS BIGINT), unnest([
    {'c': 'branch_name', 'v': branch_name, 'w': 50}, {'c': 'branch_street', 'v': branch_street, 'w': 50},
    {'c': 'branch_city', 'v': branch_city, 'w': 50}, {'c': 'branch_state', 'v': branch_state, 'w': 2},
    {'c': 'branch_zip', 'v': branch_zip, 'w': 5}, {'c': 'branch_phone', 'v': branch_phone, 'w': 15}]) FROM conf_b
  UNION ALL
  SELECT 'transactions', CAST(transaction_id AS BIGINT), unnest([
    {'c': 'cust_cc_no', 'v': cust_cc_no, 'w': 16}, {'c': 'timeid', 'v': timeid, 'w': 8},
    {'c': 'transaction_type', 'v': transaction_type, 'w': 50}]) FROM conf_t
) CROSS JOIN LATERAL (SELECT x.c AS column_name, length(x.v) AS length, x.w AS width)
WHERE length > width
