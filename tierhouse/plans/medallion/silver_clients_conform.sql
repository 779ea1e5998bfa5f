-- The customers' needed columns, under their standard names.
SELECT customerid AS id_client, first_name, last_name, country, continent FROM sales_customers
