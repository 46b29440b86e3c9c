SELECT fetch_id, application_id, application_status, credit_history, dependents, education, gender, income, married,
       property_area, self_employed, loan_term_months, notes
FROM feed_rows
