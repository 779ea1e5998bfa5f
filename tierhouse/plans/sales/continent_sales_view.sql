-- The sales that both the till and the lookup place in Africa.
SELECT * FROM city_sales
WHERE continent = 'AF' AND city IN (SELECT city FROM geo_lookup WHERE continent = 'AF')
