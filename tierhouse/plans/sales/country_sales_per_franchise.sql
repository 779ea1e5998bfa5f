-- Revenue per franchise of each country, halves rounded away from zero in whole numbers.
WITH places AS (
  SELECT city, continent, max(country) AS country FROM geo_lookup GROUP BY ALL HAVING count(DISTINCT country) = 1
),
sales AS (
  SELECT country, count(*) AS nb_sales, sum(amount)::BIGINT AS total_amount
  FROM city_sales JOIN places USING (city, continent)
  GROUP BY country
),
franchises AS (
  SELECT country, count(DISTINCT franchiseid) AS nb_franchises FROM sales_franchises GROUP BY country
)
SELECT *,
       sign(total_amount) * ((200 * abs(total_amount) + nb_franchises) // (2 * nullif(nb_franchises, 0))) / 100
         AS amount_per_franchise
FROM sales JOIN franchises USING (country)
