-- The unmatched clients, plus each update once per row that it matches, or once if it is new.
SELECT t.* FROM merge_clients AS t ANTI JOIN merge_clients_update AS s USING (client_id)
UNION ALL
SELECT s.client_id, s.name, s.email, s.city FROM merge_clients_update AS s LEFT JOIN merge_clients AS t USING (client_id)
