-- Clients per franchise. The ratio is rounded half up in whole numbers, so that ties are exact.
WITH counts AS (
  SELECT c.continent, c.country,
         count(DISTINCT c.customerid) AS nb_clients, count(DISTINCT f.franchiseid) AS nb_franchises
  FROM sales_customers AS c JOIN sales_franchises AS f USING (country)
  GROUP BY ALL
)
SELECT *, (200 * nb_clients + nb_franchises) // (2 * nullif(nb_franchises, 0)) / 100 AS clients_par_franchise
FROM counts
