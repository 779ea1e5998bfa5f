-- The customer source, unchanged.
SELECT * FROM sales_customers
