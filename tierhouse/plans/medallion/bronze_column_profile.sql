-- Rows, nulls and distinct values of each customer column.
SELECT 'customerid' AS column_name, count(*) AS nb_rows, count(*) - count(customerid) AS nb_null,
       count(DISTINCT customerid) AS nb_distinct
FROM sales_customers
UNION ALL SELECT 'first_name', count(*), count(*) - count(first_name), count(DISTINCT first_name) FROM sales_customers
UNION ALL SELECT 'last_name', count(*), count(*) - count(last_name), count(DISTINCT last_name) FROM sales_customers
UNION ALL SELECT 'email', count(*), count(*) - count(email), count(DISTINCT email) FROM sales_customers
UNION ALL SELECT 'phone', count(*), count(*) - count(phone), count(DISTINCT phone) FROM sales_customers
UNION ALL SELECT 'address', count(*), count(*) - count(address), count(DISTINCT address) FROM sales_customers
UNION ALL SELECT 'city', count(*), count(*) - count(city), count(DISTINCT city) FROM sales_customers
UNION ALL SELECT 'postal_code', count(*), count(*) - count(postal_code), count(DISTINCT postal_code) FROM sales_customers
UNION ALL SELECT 'country', count(*), count(*) - count(country), count(DISTINCT country) FROM sales_customers
UNION ALL SELECT 'continent', count(*), count(*) - count(continent), count(DISTINCT continent) FROM sales_customers
UNION ALL SELECT 'registered_at', count(*), count(*) - count(registered_at), count(DISTINCT registered_at) FROM sales_customers
