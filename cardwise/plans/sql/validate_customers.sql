SELECT ssn, field, value FROM (
  SELECT ssn, 'cust_phone' AS field, cust_phone AS value, coalesce(length(regexp_replace(cust_phone, '[^0-9]', '', 'g')) = 10, false) AS ok FROM customers
  UNION ALL SELECT ssn, 'cust_email', cust_email, coalesce(regexp_full_match(cust_email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false) FROM customers
  UNION ALL SELECT ssn, 'cust_state', cust_state, coalesce(upper(cust_state) IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY'), false) FROM customers
  UNION ALL SELECT ssn, 'cust_zip', cust_zip, coalesce(regexp_full_match(cust_zip, '[0-9]{5}'), false) FROM customers
  UNION ALL SELECT ssn, 'first_name', first_name, coalesce(length(first_name) > 0, false) FROM customers
  UNION ALL SELECT ssn, 'last_name', last_name, coalesce(length(last_name) > 0, false) FROM customers
  UNION ALL SELECT ssn, 'full_street_address', full_street_address, coalesce(length(full_street_address) > 0, false) FROM customers
  UNION ALL SELECT ssn, 'cust_city', cust_city, coalesce(length(cust_city) > 0, false) FROM customers
  UNION ALL SELECT ssn, 'cust_country', cust_country, coalesce(length(cust_country) > 0, false) FROM customers
) WHERE NOT ok
