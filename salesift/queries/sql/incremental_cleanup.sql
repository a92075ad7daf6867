WITH judged AS {{judged_merged_export}}
FROM {{row_states}}
