SELECT src_row,
       rank() OVER (PARTITION BY texts ORDER BY src_row) AS copy_no,
       min(src_row) OVER (PARTITION BY texts) AS first_src_row,
       count(*) OVER (PARTITION BY texts) AS copies
FROM {{read_export}}
QUALIFY copies > 1
