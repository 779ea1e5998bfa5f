-- Each batch's winners that differ from what their client's rows held just before.
WITH winners AS (
  SELECT * FROM client_feed
  WHERE client_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client_id, batch_no ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
held_before AS (
  SELECT w.batch_no, w.client_id, p.name, p.email, p.city
  FROM winners AS w ASOF JOIN winners AS p ON w.client_id = p.client_id AND w.batch_no > p.batch_no
  UNION ALL
  SELECT f.batch_no, t.*
  FROM (SELECT client_id, min(batch_no) AS batch_no FROM winners GROUP BY client_id) AS f
  JOIN merge_clients AS t USING (client_id)
)
SELECT DISTINCT w.batch_no, w.client_id, CASE WHEN h.client_id IS NULL THEN 'added' ELSE 'changed' END AS status,
       w.change_id, w.name, w.email, w.city
FROM winners AS w LEFT JOIN held_before AS h ON h.batch_no = w.batch_no AND h.client_id = w.client_id
WHERE h.client_id IS NULL
   OR h.name IS DISTINCT FROM w.name OR h.email IS DISTINCT FROM w.email OR h.city IS DISTINCT FROM w.city
