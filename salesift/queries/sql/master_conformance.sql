SELECT coalesce(e.sku, m.sku) AS sku, m.sku IS NOT NULL AS in_master, m.product_name, m.category,
       count(src_row) AS row_count,
       count(src_row) FILTER (m.sku IS NOT NULL AND e.product_name IS DISTINCT FROM m.product_name)
           AS name_differs,
       count(src_row) FILTER (m.sku IS NOT NULL AND e.category IS DISTINCT FROM m.category)
           AS category_differs
FROM sales_export AS e FULL JOIN product_master AS m ON e.sku = m.sku
GROUP BY 1, 2, 3, 4
