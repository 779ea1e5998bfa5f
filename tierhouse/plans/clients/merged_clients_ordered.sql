-- The upserted clients, numbered in the order of all columns.
WITH upserted AS (
  SELECT t.* FROM merge_clients AS t ANTI JOIN merge_clients_update AS s USING (client_id)
  UNION ALL
  SELECT s.client_id, s.name, s.email, s.city FROM merge_clients_update AS s LEFT JOIN merge_clients AS t USING (client_id)
)
SELECT row_number() OVER (ORDER BY client_id NULLS FIRST, name NULLS FIRST, email NULLS FIRST, city NULLS FIRST) AS row_no, *
FROM upserted
ORDER BY row_no
