WITH raw_rows AS (FROM archive_export), lines AS (FROM archive_lines),
     rejects AS (FROM archive_rejects), log AS (FROM archive_changes)
FROM {{verification_checks}}
