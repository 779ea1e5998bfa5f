-- Each continent's zone and sales.
SELECT z.continent, zone_name, zone_no::BIGINT AS zone_no, count(sale_id) AS nb_sales, sum(amount)::BIGINT AS total_amount
FROM (
  VALUES ('AF', 'Méridien', 1), ('EU', 'Méridien', 1), ('AS', 'Levant', 2), ('OC', 'Levant', 2),
         ('NA', 'Ponant', 3), ('SA', 'Ponant', 3), ('AN', 'Austral', 4)
) AS z (continent, zone_name, zone_no)
LEFT JOIN city_sales USING (continent)
GROUP BY ALL
