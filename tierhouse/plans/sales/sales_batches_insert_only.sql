-- The rows of each sale's first batch.
SELECT * FROM city_sales
QUALIFY batch_no = min(batch_no) OVER (PARTITION BY sale_id)
