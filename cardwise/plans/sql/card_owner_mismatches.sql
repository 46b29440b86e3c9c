SELECT t.transaction_id, t.cust_ssn, t.cust_cc_no, c.credit_card_no AS card_on_file
FROM transactions t JOIN customers c ON t.cust_ssn = c.ssn
WHERE t.cust_cc_no IS NOT NULL AND (c.credit_card_no IS NULL OR c.credit_card_no <> t.cust_cc_no)
