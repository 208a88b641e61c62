SELECT platform_id, sponsor_id, count(*) AS estimated_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM (SELECT platform_id, sponsor_id FROM member_feed UNION ALL SELECT platform_id, sponsor_id FROM feed_backlog)
WHERE platform_id IS NOT NULL AND sponsor_id IS NOT NULL
GROUP BY platform_id, sponsor_id
QUALIFY estimated_rows * 2000 >= total_rows
