-- Clients whose winner in their last batch has other details than their latest change.
WITH kept AS (
  SELECT * FROM client_feed
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY batch_no DESC, changed_at DESC NULLS LAST, change_id DESC) = 1
),
latest AS (
  SELECT * FROM client_feed
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT client_id, k.change_id AS kept_change_id, k.batch_no AS kept_batch_no,
       l.change_id AS latest_change_id, l.batch_no AS latest_batch_no
FROM kept AS k JOIN latest AS l USING (client_id)
WHERE k.name IS DISTINCT FROM l.name OR k.email IS DISTINCT FROM l.email OR k.city IS DISTINCT FROM l.city
