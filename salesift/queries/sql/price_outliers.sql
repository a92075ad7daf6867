SELECT src_row, sku, j.unit_price AS raw_price, clean_price AS unit_price,
       quantile_disc(clean_price, 0.5) OVER (PARTITION BY sku) AS median_price
FROM {{judged_export}} AS j
WHERE reason IS NULL
QUALIFY median_price > 0 AND (clean_price >= 10 * median_price OR 10 * clean_price <= median_price)
