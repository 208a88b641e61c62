-- uses: history_rows
SELECT * REPLACE ('process_engine' AS created_by, '' AS cw_user_id, '' AS cw_user_identity_id,
                  '' AS cw_user_uuid, 'ev-1' AS event_id, '' AS solr_query,
                  TIMESTAMP '2024-01-01 00:00:00' AS transaction_date)
FROM history_rows
