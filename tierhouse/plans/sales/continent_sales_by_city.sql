-- Totals of each African city that the lookup confirms.
SELECT city, count(*) AS nb_rows, count(DISTINCT sale_id) AS nb_sales, sum(amount)::BIGINT AS total_amount
FROM city_sales
WHERE continent = 'AF' AND city IN (SELECT city FROM geo_lookup WHERE continent = 'AF')
GROUP BY city
