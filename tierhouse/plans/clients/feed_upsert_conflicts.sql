-- The known clients with several feed rows.
WITH source AS (
  SELECT client_id, count(*) AS nb_source_rows, count(DISTINCT {'name': name, 'email': email, 'city': city}) AS nb_versions
  FROM client_feed
  GROUP BY client_id
),
target AS (
  SELECT client_id, count(*) AS nb_target_rows FROM merge_clients GROUP BY client_id
)
SELECT * FROM source JOIN target USING (client_id) WHERE nb_source_rows > 1
