WITH judged AS {{judged_feed}}
FROM {{row_states}}
