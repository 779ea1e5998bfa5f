-- The sales that the lookup does not confirm, with the first reason.
SELECT *,
       CASE WHEN city IS NULL THEN 'null_city'
            WHEN NOT EXISTS (SELECT 1 FROM geo_lookup AS g WHERE g.city = s.city) THEN 'unknown_city'
            WHEN continent IS NULL THEN 'null_continent'
            ELSE 'continent_mismatch' END AS reason
FROM city_sales AS s
WHERE NOT EXISTS (SELECT 1 FROM geo_lookup AS g WHERE g.city = s.city AND g.continent = s.continent)
