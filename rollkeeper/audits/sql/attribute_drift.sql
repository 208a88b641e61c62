-- uses: judged_feed
SELECT platform_id, sponsor_id, c.member_id AS stored_member_id, c.sub_client AS stored_sub_client,
       f.member_id AS feed_member_id, f.sub_client AS feed_sub_client
FROM judged_feed f JOIN status_current c USING (platform_id, sponsor_id)
WINDOW member AS (PARTITION BY platform_id, sponsor_id)
QUALIFY bool_and(f.status IS NOT DISTINCT FROM c.status) OVER member
    AND bool_and(f.member_id IS DISTINCT FROM c.member_id OR f.sub_client IS DISTINCT FROM c.sub_client) OVER member
    AND row_number() OVER (member ORDER BY f.member_id NULLS LAST, f.sub_client NULLS LAST) = 1
