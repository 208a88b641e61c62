-- uses: delivery_history_rows, status_job_run_counts
WITH added AS (
    SELECT * FROM delivery_history_rows
    WHERE sponsor_id = delivered_by
      AND sponsor_id IN (SELECT sponsor_id FROM sponsor_runs WHERE event_id IS NOT NULL)
)
SELECT sponsor_id, event_id, outcome, feed_rows,
       (SELECT count(*) FROM member_feed f
        WHERE f.delivered_by = r.sponsor_id
          AND (r.event_id IS NULL OR f.platform_id IS NULL OR f.sponsor_id IS DISTINCT FROM f.delivered_by)
       ) AS quarantined_rows,
       (SELECT count(*) FROM added WHERE delivered_by = r.sponsor_id) AS history_rows,
       (SELECT count(DISTINCT platform_id) FROM added WHERE delivered_by = r.sponsor_id) AS current_rows
FROM sponsor_runs r JOIN status_job_run_counts USING (sponsor_id)
