-- The lookup, plus the customers' complete places whose city and country it lacks.
SELECT * FROM geo_lookup
UNION ALL
SELECT DISTINCT city, country, continent
FROM sales_customers ANTI JOIN geo_lookup USING (city, country)
WHERE city IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL
