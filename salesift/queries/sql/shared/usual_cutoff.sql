SELECT TIMESTAMP '2026-10-01 00:00:00'
