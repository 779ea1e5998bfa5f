-- Each sale once, as its last batch reports it.
SELECT * FROM city_sales
QUALIFY row_number() OVER (
  PARTITION BY sale_id
  ORDER BY batch_no DESC, sold_at DESC NULLS LAST, amount DESC NULLS LAST, city DESC NULLS LAST, continent DESC NULLS LAST
) = 1
