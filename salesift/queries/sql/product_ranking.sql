WITH products AS (
    SELECT category, sku, product_name, sum(quantity)::BIGINT AS units,
           sum(line_total)::DECIMAL(22, 2) AS revenue, (100 * revenue)::HUGEINT AS cents
    FROM {{valid_sales}}
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (cents),
       (dense_rank() OVER (peers ORDER BY cents DESC))::INTEGER AS rank_in_category,
       round(100000 * cents // nullif(sum(cents) OVER peers, 0) * 0.001, 2)::DECIMAL(9, 2)
           AS share_of_category_pct
FROM products
WINDOW peers AS (PARTITION BY category)
