-- Cities with several lookup rows, and their sales.
SELECT city, count(*) AS nb_lookup_rows,
       count(DISTINCT country) AS nb_countries, count(DISTINCT continent) AS nb_continents,
       nb_countries > 1 OR nb_continents > 1 AS is_ambiguous,
       (SELECT count(*) FROM city_sales AS s WHERE s.city = g.city) AS nb_sales
FROM geo_lookup AS g
WHERE city IS NOT NULL
GROUP BY city
HAVING count(*) > 1
