-- Figures of the target after each of the four stages.
WITH inserted AS (
  SELECT * FROM merge_clients
  UNION ALL
  SELECT * FROM merge_clients_update ANTI JOIN merge_clients USING (client_id)
),
upserted AS (
  SELECT t.* FROM merge_clients AS t ANTI JOIN merge_clients_update AS s USING (client_id)
  UNION ALL
  SELECT s.client_id, s.name, s.email, s.city FROM merge_clients_update AS s LEFT JOIN merge_clients AS t USING (client_id)
),
stage_rows AS (
  SELECT 'loaded' AS stage, * FROM merge_clients
  UNION ALL SELECT 'insert_only', * FROM inserted
  UNION ALL SELECT 'reset', * FROM merge_clients
  UNION ALL SELECT 'upsert', * FROM upserted
)
SELECT stages.stage, count(t.stage) AS nb_rows, count(DISTINCT t.client_id) AS nb_ids,
       count(s.client_id) AS nb_rows_as_source
FROM (VALUES ('loaded'), ('insert_only'), ('reset'), ('upsert')) AS stages (stage)
LEFT JOIN stage_rows AS t ON t.stage = stages.stage
LEFT JOIN merge_clients_update AS s
  ON s.client_id = t.client_id AND s.name IS NOT DISTINCT FROM t.name
  AND s.email IS NOT DISTINCT FROM t.email AND s.city IS NOT DISTINCT FROM t.city
GROUP BY stages.stage
