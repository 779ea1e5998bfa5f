-- The rows that the upsert updates and inserts.
WITH counts AS (
  SELECT (SELECT count(*) FROM merge_clients SEMI JOIN merge_clients_update USING (client_id)) AS updated,
         (SELECT count(*) FROM merge_clients_update ANTI JOIN merge_clients USING (client_id)) AS inserted
)
SELECT updated + inserted AS num_affected_rows, updated AS num_updated_rows,
       0::BIGINT AS num_deleted_rows, inserted AS num_inserted_rows
FROM counts
