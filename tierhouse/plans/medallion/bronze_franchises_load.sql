-- The franchise source, unchanged.
SELECT * FROM sales_franchises
