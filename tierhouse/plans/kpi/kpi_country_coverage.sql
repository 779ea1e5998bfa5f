-- Each country's rows on both sides, and the pairs that a join on it would make.
WITH counts AS (
  SELECT country, count(*) FILTER (is_client) AS nb_client_rows, count(*) FILTER (NOT is_client) AS nb_franchise_rows
  FROM (SELECT country, true AS is_client FROM sales_customers UNION ALL SELECT country, false FROM sales_franchises)
  GROUP BY country
)
SELECT country,
       CASE WHEN country IS NULL THEN 'null_country'
            WHEN nb_client_rows > 0 AND nb_franchise_rows > 0 THEN 'matched'
            WHEN nb_client_rows > 0 THEN 'clients_only'
            ELSE 'franchises_only' END AS status,
       nb_client_rows, nb_franchise_rows,
       CASE WHEN status = 'matched' THEN nb_client_rows * nb_franchise_rows ELSE 0 END AS nb_pairs
FROM counts
