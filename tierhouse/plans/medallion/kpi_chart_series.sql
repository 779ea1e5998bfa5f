-- One bar per country: the mean of its rounded ratios, added up in hundredths.
WITH counts AS (
  SELECT c.continent, c.country,
         count(DISTINCT c.customerid) AS nb_clients, count(DISTINCT f.franchiseid) AS nb_franchises
  FROM sales_customers AS c JOIN sales_franchises AS f USING (country)
  GROUP BY ALL
),
bars AS (
  SELECT country, nb_franchises,
         sum((200 * nb_clients + nb_franchises) // (2 * nullif(nb_franchises, 0))) / (100 * count(*)) AS bar_height
  FROM counts
  GROUP BY ALL
)
SELECT *, CASE WHEN bar_height > 0 THEN printf('%.1f', bar_height) END AS label
FROM bars
