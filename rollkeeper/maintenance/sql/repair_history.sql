SELECT * FROM status_current c
WHERE NOT EXISTS (
    SELECT 1 FROM status_history h
    WHERE h.platform_id = c.platform_id AND h.sponsor_id = c.sponsor_id AND h.status IS NOT DISTINCT FROM c.status)
