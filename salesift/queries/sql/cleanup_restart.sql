WITH earlier AS (
    WITH raw_rows AS (FROM sales_export), products AS (FROM product_master),
         cutoff AS (SELECT TIMESTAMP '2026-01-01 00:00:00'), judged AS {{judged_rows}}
    FROM {{table_sizes}}
), later AS (
    WITH judged AS {{judged_export}}
    FROM {{table_sizes}}
)
SELECT unnest(['first_run', 'after_stop']) AS moment, * FROM earlier
UNION ALL SELECT 'after_restart', * FROM later
