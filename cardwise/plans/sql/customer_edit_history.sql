, originals AS (
  SELECT ssn, unnest(['FIRST_NAME','MIDDLE_NAME','LAST_NAME','CUST_PHONE','CUST_EMAIL','FULL_STREET_ADDRESS','CUST_CITY','CUST_STATE','CUST_ZIP','CUST_COUNTRY']) AS field,
         unnest([first_name, middle_name, last_name, cust_phone, cust_email, full_street_address, cust_city, cust_state, cust_zip, cust_country]) AS original
  FROM customers
)
SELECT e.edit_seq, CAST(e.ssn AS INTEGER) AS ssn, e.field,
       CASE WHEN row_number() OVER w = 1 THEN o.original ELSE lag(e.new_value) OVER w END AS previous_value,
       e.new_value, e.edited_at
FROM normalized_edits e LEFT JOIN originals o ON o.ssn = e.ssn AND o.field = e.field
WHERE e.accepted
WINDOW w AS (PARTITION BY e.ssn, e.field ORDER BY e.edit_seq)
