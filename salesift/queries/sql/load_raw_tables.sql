SELECT (SELECT count(sku) FROM product_master) AS products, count(*) AS export_rows, count(DISTINCT order_id) AS orders
FROM sales_export
