FROM archive_lines WHERE status <> 'cancelled'
