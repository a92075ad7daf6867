WITH judged AS {{judged_export}}
SELECT column_name, rule, count(*) AS cells,
       round(100000 * cells // (SELECT count(*) FROM {{kept_lines}}) * 0.001, 2)::DECIMAL(5, 2)
           AS pct_of_clean_rows
FROM {{logged_changes}}
GROUP BY column_name, rule
