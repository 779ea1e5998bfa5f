-- Totals of the African sales under the lookup, and under the customers' places instead.
SELECT 'before' AS stage, count(*) AS nb_sales, count(DISTINCT city) AS nb_cities, sum(amount)::BIGINT AS total_amount
FROM city_sales
WHERE continent = 'AF' AND city IN (SELECT city FROM geo_lookup WHERE continent = 'AF')
UNION ALL
SELECT 'after', count(*), count(DISTINCT city), sum(amount)::BIGINT
FROM city_sales
WHERE continent = 'AF' AND city IN (SELECT city FROM sales_customers WHERE continent = 'AF')
