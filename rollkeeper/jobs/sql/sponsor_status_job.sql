-- uses: delivery_current_rows
WITH written AS (
    SELECT * EXCLUDE (delivered_by)
             REPLACE ('ev-1' AS event_id, TIMESTAMP '2024-01-01 00:00:00' AS transaction_date)
    FROM delivery_current_rows
    WHERE delivered_by = '001'
)
SELECT * FROM written
UNION ALL
SELECT * FROM status_current ANTI JOIN written USING (platform_id, sponsor_id)
