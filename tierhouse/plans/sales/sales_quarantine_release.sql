-- The sales that the lookup leaves in quarantine, and whether the places that customers name release them.
WITH current_rows AS (
  SELECT * FROM city_sales
  QUALIFY row_number() OVER (
    PARTITION BY sale_id
    ORDER BY batch_no DESC, sold_at DESC NULLS LAST, amount DESC NULLS LAST, city DESC NULLS LAST, continent DESC NULLS LAST
  ) = 1
), added AS (
  SELECT city, continent FROM sales_customers ANTI JOIN geo_lookup USING (city, country) WHERE country IS NOT NULL
)
SELECT sale_id, city, continent, amount, sold_at, batch_no,
       sold_at IS NOT NULL AND EXISTS (FROM added WHERE city = sale.city AND continent = sale.continent) AS is_released
FROM current_rows AS sale
WHERE sold_at IS NULL OR NOT EXISTS (FROM geo_lookup WHERE city = sale.city AND continent = sale.continent)
