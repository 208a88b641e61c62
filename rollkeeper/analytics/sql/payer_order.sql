-- uses: status_intervals
WITH unbroken AS (
    SELECT * FROM status_intervals
    QUALIFY bool_and(coalesce(status IN ('claimed', 'unclaimed'), false))
        OVER (PARTITION BY platform_id, sponsor_id ORDER BY valid_from DESC)
),
coverages AS (
    SELECT platform_id, sponsor_id,
           EXISTS (
               SELECT 1 FROM member_feed f
               WHERE f.platform_id = c.platform_id AND f.sponsor_id = c.sponsor_id AND f.delivered_by = c.sponsor_id
                 AND relationship = 'self') AS is_subscriber,
           (SELECT min(valid_from) FROM unbroken u
            WHERE u.platform_id = c.platform_id AND u.sponsor_id = c.sponsor_id) AS covered_since
    FROM status_current c
    WHERE status IN ('claimed', 'unclaimed') AND platform_id <> ''
)
SELECT *,
       CAST(row_number() OVER (person ORDER BY is_subscriber DESC, covered_since NULLS LAST, sponsor_id) AS INTEGER)
           AS payer_order,
       count(*) OVER person AS coverages
FROM coverages
WINDOW person AS (PARTITION BY platform_id)
QUALIFY count(*) OVER person > 1
