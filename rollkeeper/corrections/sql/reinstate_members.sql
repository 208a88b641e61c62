-- uses: loosely_read_feed, ranked_history
WITH active AS (
    SELECT platform_id, sponsor_id, max(transaction_date) AS listed_at
    FROM loosely_read_feed
    WHERE sponsor_id = delivered_by
    GROUP BY ALL
    HAVING bool_and(coalesce(word IN ('false', 'f', 'no', 'n', '0'), false))
),
last_claims AS (
    SELECT * FROM ranked_history
    WHERE status IN ('claimed', 'unclaimed')
    QUALIFY row_number() OVER (PARTITION BY platform_id, sponsor_id ORDER BY place) = 1 AND status = 'claimed'
)
SELECT platform_id, sponsor_id, 'process_engine' AS created_by,
       if(h.status IS NULL, '', h.cw_user_id) AS cw_user_id,
       if(h.status IS NULL, '', h.cw_user_identity_id) AS cw_user_identity_id,
       if(h.status IS NULL, '', h.cw_user_uuid) AS cw_user_uuid,
       'correction-1' AS event_id, c.member_id, c.solr_query, coalesce(h.status, 'unclaimed') AS status, c.sub_client,
       TIMESTAMP '2024-01-01' AS transaction_date
FROM status_current c
JOIN active USING (platform_id, sponsor_id)
LEFT JOIN last_claims h USING (platform_id, sponsor_id)
WHERE c.status = 'terminated' AND listed_at > c.transaction_date
