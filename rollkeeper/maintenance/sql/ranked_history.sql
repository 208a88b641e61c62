-- The history with each row's place among its member's rows, latest first. Tied rows share a place.
SELECT *, rank() OVER (
    PARTITION BY platform_id, sponsor_id
    ORDER BY transaction_date DESC NULLS LAST,
             list_position(['terminated', 'claimed', 'unclaimed'], status) NULLS LAST,
             status NULLS LAST, member_id NULLS LAST, sub_client NULLS LAST,
             created_by NULLS FIRST, cw_user_id NULLS FIRST, cw_user_identity_id NULLS FIRST,
             cw_user_uuid NULLS FIRST, event_id NULLS FIRST, solr_query NULLS FIRST) AS place
FROM status_history
