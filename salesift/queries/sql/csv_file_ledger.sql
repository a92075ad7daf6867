SELECT file_name,
       count(*) AS line_count,
       count(*) FILTER (kind = 'empty') AS empty_lines,
       count(*) FILTER (kind = 'header') AS header_lines,
       count(src_row) AS records,
       count(*) FILTER (kind = 'malformed') AS malformed_lines,
       min(src_row) AS first_src_row,
       max(src_row) AS last_src_row,
       min(byte_offset) FILTER (kind = 'malformed') AS first_malformed_offset
FROM {{classified_csv_lines}}
GROUP BY file_name
