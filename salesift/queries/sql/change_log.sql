WITH judged AS {{judged_export}}
FROM {{logged_changes}}
