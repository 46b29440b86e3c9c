SELECT request_id, field, value FROM (
  SELECT request_id, 'zip' AS field, zip AS value, coalesce(regexp_full_match(zip, '[0-9]{5}'), false) AS ok FROM lookup_requests
  UNION ALL SELECT request_id, 'card', card, coalesce(regexp_full_match(card, '[0-9]{16}'), false) FROM lookup_requests
  UNION ALL SELECT request_id, 'phone', phone, coalesce(length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10, false) FROM lookup_requests
  UNION ALL SELECT request_id, 'month', month, coalesce(regexp_full_match(month, '0*([1-9]|1[0-2])'), false) FROM lookup_requests
  UNION ALL SELECT request_id, 'year', year, coalesce(regexp_full_match(year, '[0-9]{4}'), false) FROM lookup_requests
  UNION ALL SELECT request_id, 'start_date', start_date, coalesce(regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(start_date, '%m/%d/%Y') IS NOT NULL AND NOT ends_with(start_date, '/0000'), false) FROM lookup_requests
  UNION ALL SELECT request_id, 'end_date', end_date, coalesce(regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(end_date, '%m/%d/%Y') IS NOT NULL AND NOT ends_with(end_date, '/0000'), false) FROM lookup_requests
) WHERE NOT ok
