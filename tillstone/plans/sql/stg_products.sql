SELECT * FROM staged_products
