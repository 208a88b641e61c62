SELECT platform_id, sponsor_id, c.transaction_date AS terminated_at, count(*) AS feed_rows,
       max(f.transaction_date) AS last_listed_at,
       coalesce(max(f.transaction_date) > c.transaction_date, false) AS is_newer
FROM member_feed f JOIN status_current c USING (platform_id, sponsor_id)
WHERE status = 'terminated'
GROUP BY platform_id, sponsor_id, c.transaction_date
HAVING bool_and(coalesce(is_terminated NOT IN ('true', 'TRUE'), false))
