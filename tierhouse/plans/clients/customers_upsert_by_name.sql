-- The customers after an upsert of the extract, whose columns are matched by name.
SELECT t.* FROM sales_customers AS t ANTI JOIN customer_updates AS s USING (customerid)
UNION ALL BY NAME
SELECT s.* EXCLUDE (exported_at) FROM customer_updates AS s LEFT JOIN sales_customers AS t USING (customerid)
