-- Revenue per city and week, from each sale's last word if that has a time and a confirmed place.
WITH current_rows AS (
  SELECT * FROM city_sales
  QUALIFY row_number() OVER (
    PARTITION BY sale_id
    ORDER BY batch_no DESC, sold_at DESC NULLS LAST, amount DESC NULLS LAST, city DESC NULLS LAST, continent DESC NULLS LAST
  ) = 1
)
SELECT continent, city, date_trunc('week', sold_at AT TIME ZONE 'UTC')::DATE AS week_start,
       count(*) AS nb_sales, sum(amount)::BIGINT AS total_amount
FROM current_rows SEMI JOIN geo_lookup USING (city, continent)
WHERE sold_at IS NOT NULL
GROUP BY ALL
