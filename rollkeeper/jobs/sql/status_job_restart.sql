-- uses: statuses_after_feed, history_rows
SELECT 'current' AS target, sponsor_id, status, count(*) AS row_count FROM statuses_after_feed GROUP BY ALL
UNION ALL
SELECT 'history', sponsor_id, status, count(*)
FROM (SELECT * FROM status_history UNION ALL SELECT * FROM history_rows)
GROUP BY ALL
