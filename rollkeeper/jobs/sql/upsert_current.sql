-- uses: last_queued_writes
SELECT * FROM last_queued_writes
UNION ALL
SELECT * FROM status_current ANTI JOIN last_queued_writes USING (platform_id, sponsor_id)
