SELECT r.request_id, c.first_name, c.middle_name, c.last_name, c.cust_phone, c.cust_email, c.full_street_address,
       c.cust_city, c.cust_state, c.cust_zip, c.cust_country, c.ssn
FROM (SELECT request_id, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM lookup_requests) r
JOIN customers c ON c.cust_phone = '(' || substr(r.d, 1, 3) || ')' || substr(r.d, 4, 3) || '-' || substr(r.d, 7, 4)
WHERE length(r.d) = 10
