-- Each feed record with its stored and its derived status, judged against the whole current table.
SELECT f.*,
       CASE WHEN f.is_terminated IN ('true', 'TRUE') THEN 'terminated'
            WHEN f.is_terminated IS NULL THEN NULL
            WHEN c.platform_id IS NULL THEN 'unclaimed'
            WHEN c.status IN ('claimed', 'unclaimed', 'terminated') THEN c.status
       END AS status,
       c.status AS stored_status,
       c.platform_id IS NOT NULL AS is_stored
FROM member_feed f
LEFT JOIN status_current c ON f.platform_id = c.platform_id AND f.sponsor_id = c.sponsor_id
