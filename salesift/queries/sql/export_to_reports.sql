WITH lines AS {{clean_lines}}
FROM {{monthly_report}}
