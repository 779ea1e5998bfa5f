-- Clients per franchise once the extract has replaced or added its customers.
WITH upserted AS (
  SELECT customerid, country, continent FROM sales_customers ANTI JOIN customer_updates USING (customerid)
  UNION ALL
  SELECT customerid, country, continent FROM customer_updates
),
counts AS (
  SELECT c.continent, c.country,
         count(DISTINCT c.customerid) AS nb_clients, count(DISTINCT f.franchiseid) AS nb_franchises
  FROM upserted AS c JOIN sales_franchises AS f USING (country)
  GROUP BY ALL
)
SELECT *, (200 * nb_clients + nb_franchises) // (2 * nullif(nb_franchises, 0)) / 100 AS clients_par_franchise
FROM counts
