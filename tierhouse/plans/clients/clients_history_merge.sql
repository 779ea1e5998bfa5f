-- Every version of each client, from the whole feed in the order of time.
WITH counted AS (
  SELECT * FROM client_feed
  WHERE client_id IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client_id, changed_at ORDER BY change_id DESC) = 1
), opening AS (
  SELECT * FROM counted
  WINDOW earlier AS (PARTITION BY client_id ORDER BY changed_at)
  QUALIFY row_number() OVER earlier = 1
    OR name IS DISTINCT FROM lag(name) OVER earlier
    OR email IS DISTINCT FROM lag(email) OVER earlier
    OR city IS DISTINCT FROM lag(city) OVER earlier
)
SELECT client_id, change_id, name, email, city, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY client_id ORDER BY changed_at) AS valid_to, valid_to IS NULL AS is_current
FROM opening
