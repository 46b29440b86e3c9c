SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, quarter, month, count(*) AS transaction_count, CAST(sum(v) AS DOUBLE) AS total_value
FROM (SELECT CAST(substr(timeid, 1, 4) AS INTEGER) AS year, (CAST(substr(timeid, 5, 2) AS INTEGER) + 2) // 3 AS quarter,
             CAST(substr(timeid, 5, 2) AS INTEGER) AS month, CAST(transaction_value AS DECIMAL(30,2)) AS v
      FROM transactions WHERE timeid IS NOT NULL)
GROUP BY ROLLUP (year, quarter, month)
