SELECT * FROM cleaned_products
