-- uses: judged_feed
SELECT stored_status AS old_status, status AS new_status, NOT is_stored AS is_new, count(*) AS n
FROM judged_feed
GROUP BY ALL
