-- uses: judged_feed
SELECT delivered_by, is_terminated,
       CASE WHEN is_terminated IN ('true', 'TRUE') THEN 'terminated'
            WHEN is_terminated IS NULL THEN 'unknown'
            ELSE 'not_terminated' END AS read_as,
       read_as = 'not_terminated'
           AND regexp_full_match(is_terminated, ' *([Tt]([Rr][Uu][Ee])?|[Yy]([Ee][Ss])?|1) *') AS is_suspect,
       count(*) AS row_count,
       count(DISTINCT (platform_id, sponsor_id)) FILTER (stored_status IN ('claimed', 'unclaimed')) AS live_members
FROM judged_feed
GROUP BY delivered_by, is_terminated
