SELECT * FROM loan_applications WHERE Married = 'Yes' AND Gender = 'Male'
