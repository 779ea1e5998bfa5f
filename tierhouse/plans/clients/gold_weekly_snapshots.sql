-- Each country's clients at the start and at the end of every week with a change, looked up instant by instant.
WITH changes AS (
  SELECT client_id, city, changed_at AT TIME ZONE 'UTC' AS changed_at, change_id FROM client_feed
  WHERE client_id IS NOT NULL AND changed_at IS NOT NULL
), weeks AS (
  SELECT DISTINCT date_trunc('week', changed_at)::DATE AS week_start FROM changes
), instants AS (
  SELECT week_start AS instant FROM weeks UNION SELECT week_start + 7 FROM weeks
), latest AS (
  SELECT instant, client_id, city FROM instants JOIN changes ON changed_at < instant
  QUALIFY row_number() OVER (PARTITION BY instant, client_id ORDER BY changed_at DESC, change_id DESC) = 1
), homes AS (
  FROM latest
  UNION ALL
  FROM (SELECT instant, client_id, city FROM instants, merge_clients WHERE client_id IS NOT NULL)
  ANTI JOIN latest USING (instant, client_id)
), present AS (
  SELECT week_start, country, client_id, bool_or(instant = week_start) AS at_start, bool_or(instant > week_start) AS at_end
  FROM homes
  JOIN (SELECT city, min(country) AS country FROM geo_lookup GROUP BY city HAVING count(DISTINCT country) = 1) USING (city)
  JOIN weeks ON instant IN (week_start, week_start + 7)
  GROUP BY ALL
), countries AS (
  SELECT country, count(DISTINCT franchiseid) AS nb_franchises FROM sales_franchises WHERE country IS NOT NULL GROUP BY ALL
), counted AS (
  SELECT week_start, country, count(*) FILTER (at_end) AS nb_clients,
         count(*) FILTER (at_end AND NOT at_start) AS nb_gained, count(*) FILTER (at_start AND NOT at_end) AS nb_lost,
         nb_franchises
  FROM (FROM weeks, countries) LEFT JOIN present USING (week_start, country)
  GROUP BY ALL
)
SELECT *, (200 * nb_clients + nb_franchises) // (2 * nullif(nb_franchises, 0)) / 100 AS clients_par_franchise FROM counted
