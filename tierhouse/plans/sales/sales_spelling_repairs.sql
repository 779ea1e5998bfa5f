-- Unconfirmed places that match exactly one lookup place after trimming, upper-casing and composing.
WITH listed AS (
  SELECT DISTINCT city, continent,
         nullif(nfc_normalize(upper(trim(city, ' '))), '') AS plain_city,
         nullif(nfc_normalize(upper(trim(continent, ' '))), '') AS plain_continent
  FROM geo_lookup
),
candidates AS (
  SELECT * FROM listed QUALIFY count(*) OVER (PARTITION BY plain_city, plain_continent) = 1
),
rejected AS (
  SELECT * FROM city_sales ANTI JOIN geo_lookup USING (city, continent)
)
SELECT s.city, s.continent, c.city AS lookup_city, c.continent AS lookup_continent,
       count(*) AS nb_sales, sum(amount)::BIGINT AS total_amount
FROM rejected AS s JOIN candidates AS c
  ON c.plain_city = nfc_normalize(upper(trim(s.city, ' ')))
  AND c.plain_continent = nfc_normalize(upper(trim(s.continent, ' ')))
GROUP BY ALL
