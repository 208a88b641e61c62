-- Each member's stored status once the whole feed has been applied. 'terminated' sorts before 'unclaimed'.
-- uses: changed_status
WITH written AS (
    SELECT platform_id, sponsor_id, min(status) AS status
    FROM changed_status
    WHERE platform_id IS NOT NULL AND sponsor_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM written
UNION ALL
SELECT platform_id, sponsor_id, status FROM status_current ANTI JOIN written USING (platform_id, sponsor_id)
