WITH raw_rows AS (FROM archive_export), products AS (FROM product_master), cutoff AS {{usual_cutoff}},
judged AS {{judged_rows}}, outcomes AS (
    SELECT src_row, 'outcome' AS column_name,
           nullif(concat_ws(' and ', if(l.src_row IS NULL, NULL, 'kept'), r.reason), '') AS stored_value,
           if(j.src_row IS NULL, NULL, coalesce(j.reason, 'kept')) AS fresh_value
    FROM archive_lines AS l
    FULL JOIN archive_rejects AS r USING (src_row)
    FULL JOIN judged AS j USING (src_row)
), texts AS (
    SELECT is_stored, src_row, strftime(ordered_at, '%Y-%m-%d %H:%M:%S') AS order_date,
           COLUMNS(* EXCLUDE (is_stored, src_row, ordered_at, line_total))::TEXT
    FROM (SELECT true AS is_stored, * FROM archive_lines UNION ALL SELECT false, * FROM {{kept_lines}})
    SEMI JOIN (FROM outcomes WHERE stored_value = 'kept' AND fresh_value = 'kept') USING (src_row)
), cells AS (
    SELECT src_row, column_name, max(value) FILTER (is_stored), max(value) FILTER (NOT is_stored)
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_stored, src_row))))
    GROUP BY src_row, column_name
)
FROM (FROM outcomes UNION ALL FROM cells)
WHERE stored_value IS DISTINCT FROM fresh_value
