-- The clean lines of judged.
SELECT * EXCLUDE (copy_no, email_recovered, reason) FROM {{candidate_values}} WHERE reason IS NULL
