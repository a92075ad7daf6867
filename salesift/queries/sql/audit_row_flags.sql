SELECT src_row, check_no FROM {{export_check_hits}} WHERE hit AND check_no > 1
