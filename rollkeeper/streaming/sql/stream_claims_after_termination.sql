SELECT write_id, platform_id, sponsor_id, w.transaction_date AS claimed_at, max(f.transaction_date) AS notice_at
FROM status_writes w JOIN feed_backlog f USING (platform_id, sponsor_id)
WHERE w.status = 'claimed' AND f.is_terminated IN ('true', 'TRUE')
  AND f.transaction_date BETWEEN w.transaction_date - INTERVAL 30 DAYS AND w.transaction_date
GROUP BY ALL
