-- uses: backlog_changes
SELECT platform_id, sponsor_id, created_by, cw_user_id, cw_user_identity_id, cw_user_uuid,
       event_id, member_id, solr_query, unnest(changes) AS status, sub_client, transaction_date, batch_date
FROM feed_backlog JOIN backlog_changes USING (platform_id, sponsor_id, batch_date)
