-- uses: judged_deliveries
WITH changes AS (
    SELECT DISTINCT delivered_by, platform_id, sponsor_id, status
    FROM judged_deliveries
    WHERE is_change AND platform_id IS NOT NULL AND sponsor_id IS NOT NULL
      AND delivered_by IN (SELECT sponsor_id FROM sponsor_runs WHERE event_id IS NOT NULL)
), sent AS (
    SELECT delivered_by FROM changes JOIN member_feed USING (delivered_by, platform_id, sponsor_id)
)
SELECT r.sponsor_id,
       CASE WHEN r.event_id IS NULL THEN 'failed'
            WHEN r.sponsor_id IN (SELECT delivered_by FROM member_feed) THEN 'done'
            ELSE 'skipped' END AS outcome,
       (SELECT count(*) FROM member_feed WHERE delivered_by = r.sponsor_id) AS feed_rows,
       (SELECT count(*) FROM status_current c WHERE c.sponsor_id = r.sponsor_id) AS stored_rows,
       (SELECT count(*) FROM changes WHERE delivered_by = r.sponsor_id) AS changes,
       (SELECT count(*) FROM sent WHERE delivered_by = r.sponsor_id) AS rows_sent
FROM sponsor_runs r
