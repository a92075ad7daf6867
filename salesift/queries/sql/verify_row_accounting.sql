FROM (
    SELECT src_row, e.src_row IS NOT NULL AS in_export, l.src_row IS NOT NULL AS in_lines,
           r.src_row IS NOT NULL AS in_rejects, coalesce(entries, 0) AS log_entries,
           CASE WHEN NOT in_export THEN 'not in export'
                WHEN in_lines AND in_rejects THEN 'both clean and rejected'
                WHEN NOT (in_lines OR in_rejects) THEN 'neither clean nor rejected'
                WHEN log_entries > 0 AND NOT in_lines THEN 'logged but not clean' END AS problem
    FROM archive_export AS e
    FULL JOIN archive_lines AS l USING (src_row)
    FULL JOIN archive_rejects AS r USING (src_row)
    FULL JOIN (SELECT src_row, count(*) AS entries FROM archive_changes GROUP BY src_row) USING (src_row)
)
WHERE problem IS NOT NULL
