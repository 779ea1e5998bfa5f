-- Each client's rows in both versions, and whether they are all alike.
WITH counts AS (
  SELECT client_id, count(*) FILTER (NOT is_new) AS nb_old_rows, count(*) FILTER (is_new) AS nb_new_rows,
         count(DISTINCT {'name': name, 'email': email, 'city': city}) AS versions
  FROM (SELECT *, false AS is_new FROM merge_clients UNION ALL SELECT *, true FROM merge_clients_update)
  WHERE client_id IS NOT NULL
  GROUP BY client_id
)
SELECT client_id,
       CASE WHEN nb_old_rows = 0 THEN 'added'
            WHEN nb_new_rows = 0 THEN 'removed'
            WHEN versions = 1 THEN 'unchanged'
            ELSE 'changed' END AS status,
       nb_old_rows, nb_new_rows
FROM counts
