-- The row that each delivery's run would store per changed member, still without the run's id and time.
-- uses: delivery_history_rows
SELECT * REPLACE ('process_engine' AS created_by, '' AS cw_user_id, '' AS cw_user_identity_id,
                  '' AS cw_user_uuid, '' AS solr_query)
FROM delivery_history_rows
QUALIFY row_number() OVER (
    PARTITION BY delivered_by, platform_id, sponsor_id
    ORDER BY status NULLS LAST, member_id NULLS LAST, sub_client NULLS LAST) = 1
