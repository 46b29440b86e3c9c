SELECT r.request_id, c.ssn, t.transaction_id, t.timeid, substr(t.timeid, 5, 2) || '/' || substr(t.timeid, 7, 2) || '/' || substr(t.timeid, 1, 4) AS listing_date,
       t.transaction_type, t.transaction_value, c.first_name, c.middle_name, c.last_name
FROM (SELECT request_id, regexp_replace(phone, '[^0-9]', '', 'g') AS d,
             strftime(try_strptime(start_date, '%m/%d/%Y'), '%Y%m%d') AS s, strftime(try_strptime(end_date, '%m/%d/%Y'), '%Y%m%d') AS e
      FROM lookup_requests
      WHERE regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND NOT ends_with(start_date, '/0000') AND NOT ends_with(end_date, '/0000')) r
JOIN customers c ON c.cust_phone = '(' || substr(r.d, 1, 3) || ')' || substr(r.d, 4, 3) || '-' || substr(r.d, 7, 4)
JOIN transactions t ON t.cust_ssn = c.ssn
WHERE length(r.d) = 10 AND r.s IS NOT NULL AND r.e IS NOT NULL AND t.timeid IS NOT NULL AND t.timeid BETWEEN r.s AND r.e
