SELECT rank() OVER (ORDER BY md5(format('{}-{}', line_no, copy_no)), line_no, copy_no) AS src_row, *
FROM (
    SELECT line_no, unnest(if(line_no % 83 = 0, [1, 2], [1])) AS copy_no, * EXCLUDE (line_no)
    FROM {{inject_defects}}
)
