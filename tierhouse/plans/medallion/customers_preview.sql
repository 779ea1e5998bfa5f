-- The first twenty customers in the order of all columns.
SELECT * FROM sales_customers ORDER BY ALL ASC NULLS LAST LIMIT 20
