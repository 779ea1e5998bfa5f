-- The clients after an upsert of each one's latest change in their last batch.
WITH winners AS (
  SELECT * FROM client_feed
  WHERE client_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY batch_no DESC, changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT t.* FROM merge_clients AS t ANTI JOIN winners AS s USING (client_id)
UNION ALL
SELECT s.client_id, s.name, s.email, s.city FROM winners AS s LEFT JOIN merge_clients AS t USING (client_id)
