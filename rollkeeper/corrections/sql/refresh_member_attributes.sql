WITH listed AS (
    SELECT platform_id, sponsor_id,
           if(count(DISTINCT nullif(member_id, '')) = 1, any_value(nullif(member_id, '')), NULL) AS member_id,
           if(count(DISTINCT nullif(sub_client, '')) = 1, any_value(nullif(sub_client, '')), NULL) AS sub_client
    FROM member_feed
    WHERE sponsor_id = delivered_by
    GROUP BY platform_id, sponsor_id
)
SELECT c.* REPLACE (coalesce(f.member_id, c.member_id) AS member_id, coalesce(f.sub_client, c.sub_client) AS sub_client,
                    'process_engine' AS created_by, 'correction-1' AS event_id,
                    TIMESTAMP '2024-01-01' AS transaction_date)
FROM status_current c JOIN listed f USING (platform_id, sponsor_id)
WHERE coalesce(f.member_id, c.member_id) IS DISTINCT FROM c.member_id
   OR coalesce(f.sub_client, c.sub_client) IS DISTINCT FROM c.sub_client
