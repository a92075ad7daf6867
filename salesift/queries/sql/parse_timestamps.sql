SELECT src_row, date_format, ordered_at, coalesce(ordered_at > {{usual_cutoff}}, false) AS in_future
FROM {{read_export}}
