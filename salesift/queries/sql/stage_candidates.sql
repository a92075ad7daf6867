WITH judged AS {{judged_export}}
SELECT * EXCLUDE (reason) FROM {{candidate_values}}
