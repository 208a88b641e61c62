-- The history rows that each delivery's run would add.
-- uses: judged_deliveries
SELECT platform_id, sponsor_id, created_by, cw_user_id, cw_user_identity_id, cw_user_uuid,
       event_id, member_id, solr_query, status, sub_client, transaction_date, delivered_by
FROM member_feed
JOIN (SELECT DISTINCT delivered_by, platform_id, sponsor_id, status FROM judged_deliveries WHERE is_change)
USING (delivered_by, platform_id, sponsor_id)
