SELECT t.transaction_id, t.transaction_value, concat_ws(' ', b.branch_name, CAST(b.branch_code AS VARCHAR)) AS branch_label
FROM transactions t JOIN branches b ON t.branch_code = b.branch_code WHERE t.transaction_type = 'Healthcare'
