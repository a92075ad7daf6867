-- What a reader of the cleanup of judged counts.
SELECT count(*) - count(reason) AS clean_rows,
       count(reason) AS rejected_rows,
       (SELECT count(*) FROM {{logged_changes}}) AS log_entries,
       coalesce(sum(line_total) FILTER (reason IS NULL), 0)::DECIMAL(22, 2) AS clean_total
FROM judged
