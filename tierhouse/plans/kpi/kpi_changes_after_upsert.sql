-- The gold groups before and after the extract is upserted.
WITH upserted AS (
  SELECT customerid, country, continent FROM sales_customers ANTI JOIN customer_updates USING (customerid)
  UNION ALL
  SELECT customerid, country, continent FROM customer_updates
),
old_gold AS (
  SELECT continent, country, count(DISTINCT customerid) AS clients
  FROM sales_customers SEMI JOIN sales_franchises USING (country)
  GROUP BY ALL
),
new_gold AS (
  SELECT continent, country, count(DISTINCT customerid) AS clients
  FROM upserted SEMI JOIN sales_franchises USING (country)
  GROUP BY ALL
)
SELECT coalesce(o.continent, n.continent) AS continent, coalesce(o.country, n.country) AS country,
       CASE WHEN o.country IS NULL THEN 'added'
            WHEN n.country IS NULL THEN 'removed'
            WHEN o.clients = n.clients THEN 'unchanged'
            ELSE 'changed' END AS status,
       o.clients AS old_clients, n.clients AS new_clients
FROM old_gold AS o FULL JOIN new_gold AS n ON o.country = n.country AND o.continent IS NOT DISTINCT FROM n.continent
