SELECT * FROM status_history
UNION ALL
SELECT * EXCLUDE (write_id)
FROM (SELECT DISTINCT * FROM status_writes) w
WHERE platform_id IS NOT NULL AND sponsor_id IS NOT NULL AND event_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM status_history h WHERE h.event_id = w.event_id)
