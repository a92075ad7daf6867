WITH judged AS {{judged_export}}
FROM {{kept_lines}}
