-- Confirmed sales per continent and UTC day once all have arrived.
SELECT continent, (sold_at AT TIME ZONE 'UTC')::DATE AS sale_day, count(*) AS nb_sales, sum(amount)::BIGINT AS total_amount
FROM city_sales SEMI JOIN geo_lookup USING (city, continent)
WHERE sold_at IS NOT NULL
GROUP BY ALL
