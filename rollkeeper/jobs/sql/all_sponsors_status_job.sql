-- uses: delivery_current_rows
WITH written AS (
    SELECT w.* EXCLUDE (delivered_by)
               REPLACE (r.event_id AS event_id, date_trunc('second', r.started_at) AS transaction_date)
    FROM delivery_current_rows w
    JOIN sponsor_runs r ON r.sponsor_id = w.sponsor_id AND r.sponsor_id = w.delivered_by
    WHERE r.event_id IS NOT NULL
)
SELECT * FROM written
UNION ALL
SELECT * FROM status_current ANTI JOIN written USING (platform_id, sponsor_id)
