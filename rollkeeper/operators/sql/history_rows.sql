-- uses: changed_status
SELECT platform_id, sponsor_id, created_by, cw_user_id, cw_user_identity_id, cw_user_uuid,
       event_id, member_id, solr_query, status, sub_client, transaction_date
FROM member_feed JOIN changed_status USING (platform_id, sponsor_id)
