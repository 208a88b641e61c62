-- Whatever the timing, the result is that of the jobs one after another, followed by the queue.
-- uses: all_sponsors_status_job, last_queued_writes
SELECT * FROM last_queued_writes
UNION ALL
SELECT * FROM all_sponsors_status_job ANTI JOIN last_queued_writes USING (platform_id, sponsor_id)
