SELECT DISTINCT write_id, w.platform_id, w.sponsor_id, w.status, c.status AS stored_status,
       CASE WHEN w.platform_id IS NULL OR w.sponsor_id IS NULL THEN 'null_key'
            WHEN coalesce(w.status, '') NOT IN ('claimed', 'unclaimed', 'terminated') THEN 'unknown_status'
            WHEN c.platform_id IS NULL THEN 'unknown_member'
            WHEN w.status <> 'terminated' AND c.status = 'terminated' THEN 'revives_terminated'
            WHEN nullif(w.cw_user_uuid, '') <> nullif(c.cw_user_uuid, '') THEN 'other_account'
            WHEN w.transaction_date < c.transaction_date THEN 'older_than_stored'
       END AS problem
FROM status_writes w
LEFT JOIN status_current c ON w.platform_id = c.platform_id AND w.sponsor_id = c.sponsor_id
WHERE problem IS NOT NULL
