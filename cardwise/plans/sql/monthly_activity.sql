SELECT substr(timeid, 5, 2) AS month, count(*) AS transaction_count,
       CAST(sum(CAST(transaction_value AS DECIMAL(30,2))) AS DOUBLE) AS total_value
FROM transactions WHERE timeid IS NOT NULL GROUP BY 1
