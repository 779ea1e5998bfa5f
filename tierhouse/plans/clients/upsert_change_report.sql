-- Each field in which a client row differs from its update.
WITH fields AS (
  SELECT client_id, 'name' AS column_name, t.name AS old_value, s.name AS new_value
  FROM merge_clients AS t JOIN merge_clients_update AS s USING (client_id)
  UNION ALL
  SELECT client_id, 'email', t.email, s.email FROM merge_clients AS t JOIN merge_clients_update AS s USING (client_id)
  UNION ALL
  SELECT client_id, 'city', t.city, s.city FROM merge_clients AS t JOIN merge_clients_update AS s USING (client_id)
)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value
