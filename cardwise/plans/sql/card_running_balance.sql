SELECT transaction_id, cust_cc_no, timeid, transaction_value,
       CAST(sum(CAST(transaction_value AS DECIMAL(30,2))) OVER (PARTITION BY cust_cc_no, substr(timeid, 1, 6)
            ORDER BY timeid, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM transactions WHERE cust_cc_no IS NOT NULL AND timeid IS NOT NULL
