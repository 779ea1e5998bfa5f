-- The clients, plus the updates whose id is new.
SELECT * FROM merge_clients
UNION ALL
SELECT * FROM merge_clients_update ANTI JOIN merge_clients USING (client_id)
