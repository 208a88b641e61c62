SELECT *,
       CASE WHEN platform_id IS NULL OR sponsor_id IS NULL THEN 'null_key' ELSE 'other_sponsor' END AS reason
FROM member_feed
WHERE platform_id IS NULL OR sponsor_id IS NULL OR sponsor_id <> delivered_by
