SELECT * FROM edited_customers
