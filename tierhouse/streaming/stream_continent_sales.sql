-- The confirmed African sales once all have arrived.
SELECT * FROM city_sales
WHERE continent = 'AF' AND city IN (SELECT city FROM geo_lookup WHERE continent = 'AF')
