SELECT platform_id, sponsor_id, member_id, status,
       first_value(platform_id) OVER (
           same_id ORDER BY status, transaction_date DESC NULLS LAST, platform_id) AS kept_platform_id,
       count(*) OVER same_id AS memberships
FROM status_current
WHERE status IN ('claimed', 'unclaimed') AND member_id <> ''
WINDOW same_id AS (PARTITION BY sponsor_id, member_id)
QUALIFY platform_id <> kept_platform_id
