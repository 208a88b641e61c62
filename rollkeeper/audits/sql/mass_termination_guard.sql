SELECT sponsor_id, count(*) AS live_members, count(*) FILTER (is_leaving) AS terminating,
       terminating / live_members AS share, terminating * 10 > live_members * 3 AS is_held
FROM (
    SELECT sponsor_id, EXISTS (
        SELECT 1 FROM member_feed f
        WHERE f.platform_id = c.platform_id AND f.sponsor_id = c.sponsor_id AND f.delivered_by = c.sponsor_id
          AND f.is_terminated IN ('true', 'TRUE')) AS is_leaving
    FROM status_current c
    WHERE status IN ('claimed', 'unclaimed')
)
GROUP BY sponsor_id
