-- The loaded card warehouse in plain SQL (DuckDB dialect), stated row by row:
-- conform each raw record, collapse exact repeats, drop keys that are NULL or
-- have more than one distinct conformed row, drop rows with over-wide text, and
-- drop transactions whose customer or branch reference is not loaded.
-- Queries append their SELECT after these common table expressions.
WITH
conf_c AS (
  SELECT
    TRY_CAST(SSN AS INTEGER) AS ssn,
    array_to_string(list_transform(string_split(FIRST_NAME, ' '), lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS first_name,
    lower(MIDDLE_NAME) AS middle_name,
    array_to_string(list_transform(string_split(LAST_NAME, ' '), lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS last_name,
    CREDIT_CARD_NO AS credit_card_no,
    concat_ws(' ', APT_NO, STREET_NAME) AS full_street_address,
    CUST_CITY AS cust_city, CUST_STATE AS cust_state, CUST_COUNTRY AS cust_country, CUST_ZIP AS cust_zip,
    CASE WHEN SSN IS NOT NULL AND CUST_PHONE IS NOT NULL THEN (
      SELECT CASE WHEN length(p) = 10 THEN '(' || substr(p, 1, 3) || ')' || substr(p, 4, 3) || '-' || substr(p, 7, 4) END
      FROM (SELECT CASE WHEN length(d) = 7
                   THEN d || CAST(100 + (('0x' || substr(md5('0:' || CAST(SSN AS VARCHAR)), 1, 8))::BIGINT % 900) AS VARCHAR)
                   ELSE d END AS p
            FROM (SELECT regexp_replace(CAST(CUST_PHONE AS VARCHAR), '[^0-9]', '', 'g') AS d))
    ) END AS cust_phone,
    CUST_EMAIL AS cust_email,
    TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_updated
  FROM customer_records
),
conf_b AS (
  SELECT
    TRY_CAST(BRANCH_CODE AS INTEGER) AS branch_code,
    BRANCH_NAME AS branch_name, BRANCH_STREET AS branch_street, BRANCH_CITY AS branch_city,
    BRANCH_STATE AS branch_state,
    CASE WHEN BRANCH_ZIP IS NULL THEN '99999'
         WHEN length(CAST(BRANCH_ZIP AS VARCHAR)) = 4 THEN '0' || CAST(BRANCH_ZIP AS VARCHAR)
         ELSE CAST(BRANCH_ZIP AS VARCHAR) END AS branch_zip,
    CASE WHEN regexp_full_match(BRANCH_PHONE, '[0-9]{10}')
         THEN '(' || substr(BRANCH_PHONE, 1, 3) || ')' || substr(BRANCH_PHONE, 4, 3) || '-' || substr(BRANCH_PHONE, 7, 4) END AS branch_phone,
    TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_updated
  FROM branch_records
),
conf_t AS (
  SELECT
    CREDIT_CARD_NO AS cust_cc_no,
    CASE WHEN YEAR BETWEEN 1000 AND 9999 AND MONTH BETWEEN 1 AND 12 AND DAY BETWEEN 1 AND 31
         THEN strftime(TRY_CAST(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE), '%Y%m%d') END AS timeid,
    TRY_CAST(CUST_SSN AS INTEGER) AS cust_ssn,
    TRY_CAST(BRANCH_CODE AS INTEGER) AS branch_code,
    TRANSACTION_TYPE AS transaction_type,
    TRANSACTION_VALUE AS transaction_value,
    TRY_CAST(TRANSACTION_ID AS INTEGER) AS transaction_id
  FROM credit_records
),
dist_c AS (SELECT *, count(*) AS records FROM conf_c GROUP BY ALL),
dist_b AS (SELECT *, count(*) AS records FROM conf_b GROUP BY ALL),
dist_t AS (SELECT *, count(*) AS records FROM conf_t GROUP BY ALL),
single_c AS (SELECT ssn FROM dist_c WHERE ssn IS NOT NULL GROUP BY ssn HAVING count(*) = 1),
single_b AS (SELECT branch_code FROM dist_b WHERE branch_code IS NOT NULL GROUP BY branch_code HAVING count(*) = 1),
single_t AS (SELECT transaction_id FROM dist_t WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) = 1),
loaded_c AS (
  SELECT * FROM dist_c WHERE ssn IN (SELECT ssn FROM single_c)
    AND coalesce(length(first_name) <= 50, true) AND coalesce(length(middle_name) <= 50, true)
    AND coalesce(length(last_name) <= 50, true) AND coalesce(length(credit_card_no) <= 16, true)
    AND coalesce(length(full_street_address) <= 50, true) AND coalesce(length(cust_city) <= 50, true)
    AND coalesce(length(cust_state) <= 2, true) AND coalesce(length(cust_country) <= 50, true)
    AND coalesce(length(cust_zip) <= 5, true) AND coalesce(length(cust_phone) <= 15, true)
    AND coalesce(length(cust_email) <= 50, true)
),
loaded_b AS (
  SELECT * FROM dist_b WHERE branch_code IN (SELECT branch_code FROM single_b)
    AND coalesce(length(branch_name) <= 50, true) AND coalesce(length(branch_street) <= 50, true)
    AND coalesce(length(branch_city) <= 50, true) AND coalesce(length(branch_state) <= 2, true)
    AND coalesce(length(branch_zip) <= 5, true) AND coalesce(length(branch_phone) <= 15, true)
),
loaded_t AS (
  SELECT * FROM dist_t WHERE transaction_id IN (SELECT transaction_id FROM single_t)
    AND coalesce(length(cust_cc_no) <= 16, true) AND coalesce(length(timeid) <= 8, true)
    AND coalesce(length(transaction_type) <= 50, true)
    AND (cust_ssn IS NULL OR cust_ssn IN (SELECT ssn FROM loaded_c))
    AND (branch_code IS NULL OR branch_code IN (SELECT branch_code FROM loaded_b))
),
customers AS (SELECT * EXCLUDE (records) FROM loaded_c),
branches AS (SELECT * EXCLUDE (records) FROM loaded_b),
transactions AS (SELECT * EXCLUDE (records) FROM loaded_t)
