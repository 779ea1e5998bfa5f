-- The first run adds every unmatched feed row; the second only those without an id.
WITH counts AS (
  SELECT count(*) AS unmatched, count(*) - count(client_id) AS null_ids, (SELECT count(*) FROM merge_clients) AS stored
  FROM client_feed ANTI JOIN merge_clients USING (client_id)
)
SELECT 1 AS run_no, unmatched AS num_inserted_rows, null_ids AS nb_null_id_rows, stored + unmatched AS nb_target_rows
FROM counts
UNION ALL
SELECT 2, null_ids, null_ids, stored + unmatched + null_ids FROM counts
