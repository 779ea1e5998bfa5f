-- Clients per franchise, ranked from the highest ratio down.
WITH counts AS (
  SELECT c.continent, c.country,
         count(DISTINCT c.customerid) AS nb_clients, count(DISTINCT f.franchiseid) AS nb_franchises
  FROM sales_customers AS c JOIN sales_franchises AS f USING (country)
  GROUP BY ALL
),
gold AS (
  SELECT *, (200 * nb_clients + nb_franchises) // (2 * nullif(nb_franchises, 0)) / 100 AS clients_par_franchise
  FROM counts
)
SELECT *, rank() OVER (ORDER BY clients_par_franchise DESC NULLS LAST) AS kpi_rank
FROM gold
ORDER BY kpi_rank
