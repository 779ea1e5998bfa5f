-- Each batch against the ids that the target holds just before it.
WITH batches AS (SELECT DISTINCT batch_no FROM client_feed),
batch_ids AS (SELECT DISTINCT batch_no, client_id FROM client_feed WHERE client_id IS NOT NULL),
target_rows AS (
  SELECT client_id, NULL::INTEGER AS inserted_by FROM merge_clients
  UNION ALL
  SELECT client_id, min(batch_no) FROM batch_ids ANTI JOIN merge_clients USING (client_id) GROUP BY client_id
),
counts AS (
  SELECT batch_no,
         (SELECT count(*) FROM target_rows AS t JOIN batch_ids AS i USING (client_id)
          WHERE i.batch_no = b.batch_no AND (inserted_by IS NULL OR inserted_by < b.batch_no)) AS updated,
         (SELECT count(*) FROM target_rows WHERE inserted_by = b.batch_no) AS inserted,
         (SELECT count(*) FROM target_rows WHERE inserted_by IS NULL OR inserted_by <= b.batch_no) AS nb_target_rows
  FROM batches AS b
)
SELECT batch_no, updated + inserted AS num_affected_rows, updated AS num_updated_rows,
       0::BIGINT AS num_deleted_rows, inserted AS num_inserted_rows, nb_target_rows
FROM counts
