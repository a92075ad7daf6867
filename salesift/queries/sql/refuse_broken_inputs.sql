WITH attempts AS (
    (WITH raw_rows AS (FROM sales_export), products AS (FROM product_master)
     SELECT 1 AS turn, 'sound' AS attempt, * FROM {{run_attempt}})
    UNION ALL
    (WITH raw_rows AS (FROM sales_export UNION ALL BY NAME FROM export_feed),
          products AS (FROM product_master)
     SELECT 2, 'appended_feed', * FROM {{run_attempt}})
    UNION ALL
    (WITH raw_rows AS (FROM sales_export),
          products AS (FROM product_master UNION ALL BY NAME FROM product_updates)
     SELECT 3, 'appended_updates', * FROM {{run_attempt}})
)
SELECT tried.attempt, tried.repeated_src_rows, tried.repeated_skus, tried.incomplete_products,
       tried.accepted, shown.audited_rows, shown.clean_rows, shown.rejected_rows, shown.revenue
FROM attempts AS tried
JOIN attempts AS shown ON shown.accepted AND shown.turn <= tried.turn
QUALIFY shown.turn = max(shown.turn) OVER (PARTITION BY tried.turn)
