-- uses: judged_feed
SELECT platform_id, sponsor_id, count(*) AS feed_rows, count(DISTINCT f) AS distinct_rows,
       count(DISTINCT [status]) AS statuses,
       count(*) * count(DISTINCT [status]) FILTER (NOT is_stored OR status IS DISTINCT FROM stored_status)
           AS fanout_rows
FROM judged_feed f
WHERE platform_id IS NOT NULL AND sponsor_id IS NOT NULL
GROUP BY platform_id, sponsor_id
HAVING count(*) > 1
