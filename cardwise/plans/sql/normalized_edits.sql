, normalized_edits AS (
  SELECT edit_seq, ssn, field, edited_at, reason,
         CASE WHEN reason IS NULL THEN normalized ELSE new_value END AS new_value, reason IS NULL AS accepted
  FROM (
    SELECT e.*,
      CASE WHEN field NOT IN ('FIRST_NAME','MIDDLE_NAME','LAST_NAME','CUST_PHONE','CUST_EMAIL','FULL_STREET_ADDRESS','CUST_CITY','CUST_STATE','CUST_ZIP','CUST_COUNTRY') THEN 'not_editable'
           WHEN ssn IS NULL OR ssn NOT IN (SELECT ssn FROM customers) THEN 'unknown_customer'
           WHEN new_value IS NULL OR new_value = '' THEN 'missing_value'
           WHEN field = 'CUST_PHONE' AND length(regexp_replace(new_value, '[^0-9]', '', 'g')) <> 10 THEN 'invalid_value'
           WHEN field = 'CUST_EMAIL' AND NOT regexp_full_match(new_value, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') THEN 'invalid_value'
           WHEN field = 'CUST_STATE' AND upper(new_value) NOT IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY') THEN 'invalid_value'
           WHEN field = 'CUST_ZIP' AND NOT regexp_full_match(new_value, '[0-9]{5}') THEN 'invalid_value'
      END AS reason,
      CASE WHEN field IN ('FIRST_NAME', 'LAST_NAME') THEN upper(left(new_value, 1)) || lower(substr(new_value, 2))
           WHEN field = 'MIDDLE_NAME' THEN lower(new_value)
           WHEN field = 'CUST_PHONE' THEN (SELECT '(' || substr(d, 1, 3) || ')' || substr(d, 4, 3) || '-' || substr(d, 7, 4) FROM (SELECT regexp_replace(new_value, '[^0-9]', '', 'g') AS d))
           WHEN field = 'CUST_STATE' THEN upper(new_value)
           ELSE new_value END AS normalized
    FROM (SELECT DISTINCT * FROM customer_edits) e
  )
),
edited_customers AS (
  SELECT c.ssn,
    CASE WHEN l.s_first_name IS NOT NULL THEN l.first_name ELSE c.first_name END AS first_name,
    CASE WHEN l.s_middle_name IS NOT NULL THEN l.middle_name ELSE c.middle_name END AS middle_name,
    CASE WHEN l.s_last_name IS NOT NULL THEN l.last_name ELSE c.last_name END AS last_name,
    c.credit_card_no,
    CASE WHEN l.s_full_street_address IS NOT NULL THEN l.full_street_address ELSE c.full_street_address END AS full_street_address,
    CASE WHEN l.s_cust_city IS NOT NULL THEN l.cust_city ELSE c.cust_city END AS cust_city,
    CASE WHEN l.s_cust_state IS NOT NULL THEN l.cust_state ELSE c.cust_state END AS cust_state,
    CASE WHEN l.s_cust_country IS NOT NULL THEN l.cust_country ELSE c.cust_country END AS cust_country,
    CASE WHEN l.s_cust_zip IS NOT NULL THEN l.cust_zip ELSE c.cust_zip END AS cust_zip,
    CASE WHEN l.s_cust_phone IS NOT NULL THEN l.cust_phone ELSE c.cust_phone END AS cust_phone,
    CASE WHEN l.s_cust_email IS NOT NULL THEN l.cust_email ELSE c.cust_email END AS cust_email,
    coalesce(l.stamp, c.last_updated) AS last_updated
  FROM customers c LEFT JOIN (
    SELECT ssn, max(edited_at) AS stamp,
      arg_max(new_value, edit_seq) FILTER (WHERE field = 'FIRST_NAME') AS first_name, max(edit_seq) FILTER (WHERE field = 'FIRST_NAME') AS s_first_name,
      arg_max(new_value, edit_seq) FILTER (WHERE field = 'MIDDLE_NAME') AS middle_name, max(edit_seq) FILTER (WHERE field = 'MIDDLE_NAME') AS s_middle_name,
      arg_max(new_value, edit_seq) FILTER (WHERE field = 'LAST_NAME') AS last_name, max(edit_seq) FILTER (WHERE field = 'LAST_NAME') AS s_last_name,
      arg_max(new_value, edit_seq) FILTER (WHERE field = 'FULL_STREET_ADDRESS') AS full_street_address, max(edit_seq) FILTER (WHERE field = 'FULL_STREET_ADDRESS') AS s_full_street_address,
      arg_max(new_value, edit_seq) FILTER (WHERE field = 'CUST_CITY') AS cust_city, max(edit_seq) FILTER (WHERE field = 'CUST_CITY') AS s_cust_city,
      arg_max(new_value, edit_seq) FILTER (WHERE field = 'CUST_STATE') AS cust_state, max(edit_seq) FILTER (WHERE field = 'CUST_STATE') AS s_cust_state,
      arg_max(new_value, edit_seq) FILTER (WHERE field = 'CUST_COUNTRY') AS cust_country, max(edit_seq) FILTER (WHERE field = 'CUST_COUNTRY') AS s_cust_country,
      arg_max(new_value, edit_seq) FILTER (WHERE field = 'CUST_ZIP') AS cust_zip, max(edit_seq) FILTER (WHERE field = 'CUST_ZIP') AS s_cust_zip,
      arg_max(new_value, edit_seq) FILTER (WHERE field = 'CUST_PHONE') AS cust_phone, max(edit_seq) FILTER (WHERE field = 'CUST_PHONE') AS s_cust_phone,
      arg_max(new_value, edit_seq) FILTER (WHERE field = 'CUST_EMAIL') AS cust_email, max(edit_seq) FILTER (WHERE field = 'CUST_EMAIL') AS s_cust_email
    FROM normalized_edits WHERE accepted GROUP BY ssn
  ) l ON l.ssn = c.ssn
)
