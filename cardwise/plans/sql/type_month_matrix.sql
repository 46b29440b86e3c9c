SELECT transaction_type,
  count(*) FILTER (WHERE substr(timeid, 5, 2) = '01') AS m01, count(*) FILTER (WHERE substr(timeid, 5, 2) = '02') AS m02,
  count(*) FILTER (WHERE substr(timeid, 5, 2) = '03') AS m03, count(*) FILTER (WHERE substr(timeid, 5, 2) = '04') AS m04,
  count(*) FILTER (WHERE substr(timeid, 5, 2) = '05') AS m05, count(*) FILTER (WHERE substr(timeid, 5, 2) = '06') AS m06,
  count(*) FILTER (WHERE substr(timeid, 5, 2) = '07') AS m07, count(*) FILTER (WHERE substr(timeid, 5, 2) = '08') AS m08,
  count(*) FILTER (WHERE substr(timeid, 5, 2) = '09') AS m09, count(*) FILTER (WHERE substr(timeid, 5, 2) = '10') AS m10,
  count(*) FILTER (WHERE substr(timeid, 5, 2) = '11') AS m11, count(*) FILTER (WHERE substr(timeid, 5, 2) = '12') AS m12
FROM transactions WHERE transaction_type IS NOT NULL AND timeid IS NOT NULL GROUP BY 1
