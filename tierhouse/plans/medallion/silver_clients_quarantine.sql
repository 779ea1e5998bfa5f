-- The customers that cannot count in the KPI, with the first reason.
SELECT customerid AS id_client, first_name, last_name, country, continent,
       CASE WHEN customerid IS NULL THEN 'null_id'
            WHEN country IS NULL THEN 'null_country'
            ELSE 'no_franchise' END AS reason
FROM sales_customers AS c
WHERE customerid IS NULL OR NOT EXISTS (SELECT 1 FROM sales_franchises AS f WHERE f.country = c.country)
