-- uses: backlog_changes
SELECT platform_id, sponsor_id, batch_date, old_status, changes[1] AS new_status, is_new FROM backlog_changes
