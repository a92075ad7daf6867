SELECT src_row, reason FROM {{judged_export}} WHERE reason IS NOT NULL
