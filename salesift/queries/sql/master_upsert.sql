WITH winners AS (
    SELECT sku, product_name, category, list_price
    FROM product_updates
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY sku ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT sku, coalesce(w.product_name, m.product_name) AS product_name,
       coalesce(w.category, m.category) AS category, coalesce(w.list_price, m.list_price) AS list_price,
       CASE WHEN m.sku IS NULL THEN 'inserted'
            WHEN w.product_name <> m.product_name OR w.category <> m.category
                 OR w.list_price <> m.list_price THEN 'updated'
            ELSE 'unchanged' END AS change
FROM product_master AS m FULL JOIN winners AS w USING (sku)
