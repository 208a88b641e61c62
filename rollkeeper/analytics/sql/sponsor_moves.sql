WITH members AS (
    SELECT platform_id, sponsor_id,
           min(transaction_date) FILTER (status = 'terminated') AS terminated_at,
           min(transaction_date) FILTER (status IN ('claimed', 'unclaimed')) AS joined_at
    FROM status_history
    GROUP BY ALL
)
SELECT a.platform_id, a.sponsor_id AS from_sponsor, b.sponsor_id AS to_sponsor, a.terminated_at, b.joined_at
FROM members a JOIN members b ON a.platform_id = b.platform_id AND a.sponsor_id <> b.sponsor_id
WHERE b.joined_at BETWEEN a.terminated_at AND a.terminated_at + INTERVAL 90 DAYS
QUALIFY row_number() OVER (PARTITION BY a.platform_id, a.sponsor_id ORDER BY b.joined_at, b.sponsor_id) = 1
