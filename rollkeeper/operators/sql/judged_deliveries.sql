-- Each feed record as judged by the run of its delivery, to which other sponsors' members look new.
-- uses: judged_feed
SELECT * EXCLUDE (status, stored_status, is_stored),
       CASE WHEN sponsor_id = delivered_by OR is_terminated IS NULL OR is_terminated IN ('true', 'TRUE')
            THEN status ELSE 'unclaimed' END AS status,
       sponsor_id IS DISTINCT FROM delivered_by OR NOT is_stored
           OR judged_feed.status IS DISTINCT FROM stored_status AS is_change
FROM judged_feed
