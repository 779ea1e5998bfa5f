-- Each sale once, under the first batch that brought it.
SELECT * FROM city_sales
QUALIFY row_number() OVER (PARTITION BY sale_id, city, continent, amount, sold_at ORDER BY batch_no) = 1
