WITH judged AS {{judged_feed}}, lines AS {{kept_lines}}
FROM {{monthly_report}}
