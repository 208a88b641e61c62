-- After the first run every member of the feed is stored.
-- uses: statuses_after_feed
WITH judged_again AS (
    SELECT platform_id, sponsor_id, status AS first_status,
           CASE WHEN is_terminated IN ('true', 'TRUE') THEN 'terminated'
                WHEN is_terminated IS NOT NULL AND status IN ('claimed', 'unclaimed', 'terminated') THEN status
           END AS derived
    FROM member_feed JOIN statuses_after_feed USING (platform_id, sponsor_id)
)
SELECT platform_id, sponsor_id, first_status, min(derived) AS second_status
FROM judged_again
WHERE derived IS DISTINCT FROM first_status
GROUP BY ALL
