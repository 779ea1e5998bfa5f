-- Rows, distinct keys and null keys that each of the five tables must have.
WITH customers AS (
  SELECT count(*) AS nb_rows, count(DISTINCT customerid) AS nb_keys, count(*) - count(customerid) AS nb_null_keys
  FROM sales_customers
),
franchises AS (
  SELECT count(*), count(DISTINCT franchiseid), count(*) - count(franchiseid) FROM sales_franchises
),
gold AS (
  SELECT count(*), count(DISTINCT country), count(*) - count(country)
  FROM (SELECT DISTINCT continent, country FROM sales_customers SEMI JOIN sales_franchises USING (country))
)
SELECT 'bronze' AS layer, 'sales_customers' AS table_name, * FROM customers
UNION ALL SELECT 'bronze', 'sales_franchises', * FROM franchises
UNION ALL SELECT 'silver', 'clients', * FROM customers
UNION ALL SELECT 'silver', 'franchises', * FROM franchises
UNION ALL SELECT 'gold', 'kpi_clients_per_franchise', * FROM gold
