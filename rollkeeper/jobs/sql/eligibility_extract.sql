-- Neither the jobs nor the queue remove a member, so the later table has every key.
-- uses: status_job_concurrent_writers
WITH compared AS (
    SELECT platform_id, sponsor_id, o.status AS old_status, n.status AS new_status, n.member_id, n.sub_client,
           coalesce(o.status IN ('claimed', 'unclaimed'), false) AS was_live,
           coalesce(n.status IN ('claimed', 'unclaimed'), false) AS is_live
    FROM status_job_concurrent_writers n LEFT JOIN status_current o USING (platform_id, sponsor_id)
    WHERE o.status IS DISTINCT FROM n.status OR o.member_id IS DISTINCT FROM n.member_id
       OR o.sub_client IS DISTINCT FROM n.sub_client
)
SELECT platform_id, sponsor_id,
       CASE WHEN NOT is_live THEN 'end' WHEN was_live THEN 'update'
            WHEN old_status = 'terminated' THEN 'reinstate' ELSE 'add' END AS action,
       old_status, new_status, member_id, sub_client
FROM compared
WHERE was_live OR is_live
