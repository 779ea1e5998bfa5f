-- Countries that customers place under several continents.
WITH counts AS (
  SELECT country, continent, count(DISTINCT customerid) AS nb_clients
  FROM sales_customers
  WHERE country IS NOT NULL AND continent IS NOT NULL
  GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY country ORDER BY nb_clients DESC, continent) = 1 AS is_main
FROM counts
QUALIFY count(*) OVER (PARTITION BY country) > 1
