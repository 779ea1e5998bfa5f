-- The franchises' needed columns.
SELECT franchiseid, country, size FROM sales_franchises
