SELECT batch_date, delivered_by,
       CASE WHEN f.platform_id IS NULL OR f.sponsor_id IS NULL THEN 'null_key'
            WHEN f.sponsor_id <> delivered_by THEN 'other_sponsor'
            WHEN c.platform_id IS NULL THEN 'new'
            WHEN status IS DISTINCT FROM
                 CASE WHEN is_terminated IN ('true', 'TRUE') THEN 'terminated'
                      WHEN is_terminated IS NOT NULL AND status IN ('claimed', 'unclaimed', 'terminated') THEN status
                 END THEN 'changed'
            ELSE 'unchanged' END AS route,
       count(*) AS row_count
FROM feed_backlog f
LEFT JOIN status_current c ON f.platform_id = c.platform_id AND f.sponsor_id = c.sponsor_id
GROUP BY ALL
