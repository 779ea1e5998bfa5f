-- For each id, every id that it reaches through shared e-mail addresses.
WITH RECURSIVE emails AS (
  SELECT DISTINCT client_id,
         nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS email
  FROM (SELECT client_id, email FROM merge_clients UNION ALL SELECT client_id, email FROM client_feed)
  WHERE client_id IS NOT NULL
),
links AS (
  SELECT DISTINCT a.client_id AS one, b.client_id AS other FROM emails AS a JOIN emails AS b USING (email)
),
reached AS (
  SELECT client_id, client_id AS member FROM emails
  UNION
  SELECT client_id, other FROM reached JOIN links ON one = member
)
SELECT client_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY client_id
