-- Per continent, all sales and those that the lookup confirms.
WITH checked AS (
  SELECT *, EXISTS (SELECT 1 FROM geo_lookup AS g WHERE g.city = s.city AND g.continent = s.continent) AS confirmed
  FROM city_sales AS s
)
SELECT continent, count(*) AS nb_rows, count(*) FILTER (confirmed) AS nb_confirmed,
       (sum(amount) FILTER (confirmed))::BIGINT AS confirmed_amount
FROM checked
GROUP BY continent
