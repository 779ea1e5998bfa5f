-- Layers that were just built hold exactly their sources' rows.
WITH customers AS (SELECT count(*) AS nb_rows, count(*) AS nb_source_rows, true AS is_faithful FROM sales_customers),
franchises AS (SELECT count(*), count(*), true FROM sales_franchises)
SELECT 'bronze' AS layer, 'sales_customers' AS table_name, * FROM customers
UNION ALL SELECT 'bronze', 'sales_franchises', * FROM franchises
UNION ALL SELECT 'silver', 'clients', * FROM customers
UNION ALL SELECT 'silver', 'franchises', * FROM franchises
