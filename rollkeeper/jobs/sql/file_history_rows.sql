-- The history rows that one run over the CSV lines, and one over the JSON lines, would each add.
-- uses: read_feed_csv, read_feed_json
WITH records AS (
    SELECT 'csv' AS line_format, * FROM read_feed_csv UNION ALL SELECT 'json', * FROM read_feed_json
), judged AS (
    SELECT DISTINCT line_format, r.platform_id, r.sponsor_id,
           CASE WHEN is_terminated IN ('true', 'TRUE') THEN 'terminated'
                WHEN is_terminated IS NULL THEN NULL
                WHEN c.platform_id IS NULL THEN 'unclaimed'
                WHEN c.status IN ('claimed', 'unclaimed', 'terminated') THEN c.status
           END AS derived,
           c.platform_id IS NULL OR derived IS DISTINCT FROM c.status AS is_change
    FROM records r
    LEFT JOIN status_current c ON r.platform_id = c.platform_id AND r.sponsor_id = c.sponsor_id
)
SELECT line_format, platform_id, sponsor_id, 'process_engine' AS created_by, '' AS cw_user_id,
       '' AS cw_user_identity_id, '' AS cw_user_uuid, 'ev-1' AS event_id, member_id, '' AS solr_query,
       derived AS status, sub_client, transaction_date
FROM records JOIN judged USING (line_format, platform_id, sponsor_id)
WHERE is_change
