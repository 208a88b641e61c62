WITH expired AS (
    SELECT platform_id, sponsor_id FROM status_current
    WHERE status = 'terminated' AND transaction_date < TIMESTAMP '2022-01-01'
    EXCEPT
    SELECT platform_id, sponsor_id FROM status_history WHERE transaction_date >= TIMESTAMP '2022-01-01'
)
SELECT * FROM status_history ANTI JOIN expired USING (platform_id, sponsor_id)
UNION ALL
SELECT * REPLACE (NULL AS cw_user_id, NULL AS cw_user_identity_id, NULL AS cw_user_uuid, NULL AS member_id,
                  NULL AS solr_query)
FROM status_history SEMI JOIN expired USING (platform_id, sponsor_id)
