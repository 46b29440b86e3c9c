SELECT c.ssn, c.first_name, c.middle_name, c.last_name, c.credit_card_no, c.full_street_address, c.cust_city, c.cust_state,
       c.cust_country, c.cust_zip, c.cust_phone,
       CASE WHEN v.ssn IS NOT NULL THEN v.value ELSE c.cust_email END AS cust_email,
       CASE WHEN v.ssn IS NOT NULL THEN TIMESTAMP '2020-01-01 00:00:00' ELSE c.last_updated END AS last_updated
FROM customers c LEFT JOIN (
  SELECT ssn, arg_max(new_value, edit_seq) AS value FROM normalized_edits WHERE accepted AND field = 'CUST_EMAIL' GROUP BY ssn
) v ON v.ssn = c.ssn
