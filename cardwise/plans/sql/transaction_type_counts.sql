SELECT transaction_type, count(*) AS transaction_count FROM transactions
WHERE transaction_type IS NOT NULL GROUP BY transaction_type
