-- uses: judged_deliveries
SELECT delivered_by, platform_id, sponsor_id, c.status AS stored_status, min(f.status) AS written_status,
       count(*) AS feed_rows
FROM judged_deliveries f JOIN status_current c USING (platform_id, sponsor_id)
WHERE sponsor_id <> delivered_by
GROUP BY ALL
HAVING stored_status IS DISTINCT FROM written_status
