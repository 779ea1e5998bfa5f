-- The clients after an upsert of only the updates whose city the lookup knows.
WITH accepted AS (
  SELECT * FROM merge_clients_update SEMI JOIN geo_lookup USING (city)
)
SELECT t.* FROM merge_clients AS t ANTI JOIN accepted AS s USING (client_id)
UNION ALL
SELECT s.client_id, s.name, s.email, s.city FROM accepted AS s LEFT JOIN merge_clients AS t USING (client_id)
