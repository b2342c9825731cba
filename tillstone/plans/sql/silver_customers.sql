SELECT * FROM cleaned_customers
