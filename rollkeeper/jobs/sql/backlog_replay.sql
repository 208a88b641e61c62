-- uses: backlog_replay_history
WITH written AS (
    SELECT * EXCLUDE (batch_date)
             REPLACE ('process_engine' AS created_by, '' AS cw_user_id, '' AS cw_user_identity_id,
                      '' AS cw_user_uuid, 'ev-' || batch_date AS event_id, '' AS solr_query,
                      CAST(batch_date AS TIMESTAMP) AS transaction_date)
    FROM backlog_replay_history
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, sponsor_id
        ORDER BY batch_date DESC, status NULLS LAST, member_id NULLS LAST, sub_client NULLS LAST) = 1
)
SELECT * FROM written
UNION ALL
SELECT * FROM status_current ANTI JOIN written USING (platform_id, sponsor_id)
