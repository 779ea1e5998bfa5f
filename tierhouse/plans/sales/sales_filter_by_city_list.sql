-- The African sales in the watched cities.
SELECT * FROM city_sales
WHERE continent = 'AF' AND city IN ('Okwambé', 'N''Tsavoru', 'Port Zhelumi', 'Quorvane')
