SELECT cust_cc_no, year, month, CAST(total AS DOUBLE) AS total_value,
       lag(year) OVER w AS previous_year, lag(month) OVER w AS previous_month,
       CAST(lag(total) OVER w AS DOUBLE) AS previous_total, CAST(total - lag(total) OVER w AS DOUBLE) AS change
FROM (SELECT cust_cc_no, substr(timeid, 1, 4) AS year, substr(timeid, 5, 2) AS month,
             sum(CAST(transaction_value AS DECIMAL(30,2))) AS total
      FROM transactions WHERE cust_cc_no IS NOT NULL AND timeid IS NOT NULL GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY cust_cc_no ORDER BY year, month)
