SELECT platform_id, sponsor_id, 'process_engine' AS created_by, '' AS cw_user_id,
       '' AS cw_user_identity_id, '' AS cw_user_uuid, 'ev-1' AS event_id, member_id, '' AS solr_query,
       CASE WHEN bool_or(is_terminated IN ('true', 'TRUE')) OVER member THEN 'terminated'
            WHEN count(is_terminated) OVER member > 0 THEN 'unclaimed' END AS status,
       sub_client, TIMESTAMP '2024-01-01 00:00:00' AS transaction_date
FROM member_feed
WHERE platform_id IS NOT NULL AND sponsor_id IS NOT NULL
WINDOW member AS (PARTITION BY platform_id, sponsor_id)
QUALIFY row_number() OVER (member ORDER BY member_id NULLS LAST, sub_client NULLS LAST) = 1
