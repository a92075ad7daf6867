WITH raw_rows AS (FROM sales_export), judged AS {{judged_export}}, lines AS {{kept_lines}},
     rejects AS (FROM judged WHERE reason IS NOT NULL), log AS {{logged_changes}}
FROM {{verification_checks}}
