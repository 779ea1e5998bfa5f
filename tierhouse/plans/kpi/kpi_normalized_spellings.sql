-- Clients per franchise after trimming, upper-casing and composing the place names.
WITH customers AS (
  SELECT customerid, nullif(nfc_normalize(upper(trim(country, ' '))), '') AS country,
         nullif(nfc_normalize(upper(trim(continent, ' '))), '') AS continent
  FROM sales_customers
),
franchises AS (
  SELECT franchiseid, nullif(nfc_normalize(upper(trim(country, ' '))), '') AS country FROM sales_franchises
),
counts AS (
  SELECT c.continent, c.country,
         count(DISTINCT c.customerid) AS nb_clients, count(DISTINCT f.franchiseid) AS nb_franchises
  FROM customers AS c JOIN franchises AS f USING (country)
  GROUP BY ALL
)
SELECT *, (200 * nb_clients + nb_franchises) // (2 * nullif(nb_franchises, 0)) / 100 AS clients_par_franchise
FROM counts
