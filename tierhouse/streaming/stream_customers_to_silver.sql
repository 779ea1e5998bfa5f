-- Silver once every customer row has arrived.
SELECT customerid AS id_client, first_name, last_name, country, continent FROM sales_customers
