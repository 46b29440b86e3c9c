SELECT concat_ws(' ', b.branch_name, CAST(b.branch_code AS VARCHAR)) AS branch_label, count(*) AS transaction_count,
       CAST(sum(CAST(t.transaction_value AS DECIMAL(30,2))) AS DOUBLE) AS total_value
FROM transactions t JOIN branches b ON t.branch_code = b.branch_code WHERE t.transaction_type = 'Healthcare' GROUP BY 1
ORDER BY total_value DESC NULLS LAST, branch_label LIMIT 5
