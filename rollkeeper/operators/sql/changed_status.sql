-- uses: judged_feed
SELECT platform_id, sponsor_id, status FROM judged_feed
EXCEPT
SELECT platform_id, sponsor_id, status FROM status_current
