WITH deliveries AS (
    SELECT *, lag(batch_date) OVER (PARTITION BY delivered_by ORDER BY batch_date) AS previous_date
    FROM (SELECT DISTINCT delivered_by, batch_date FROM feed_backlog)
), members AS (
    SELECT d.*, platform_id IS NOT NULL AND sponsor_id IS NOT NULL AS is_member,
           bool_or(is_flagged) FILTER (f.batch_date = d.batch_date) AS flagged_now,
           bool_or(is_flagged) FILTER (f.batch_date = d.previous_date) AS flagged_before
    FROM deliveries d
    JOIN (SELECT *, coalesce(is_terminated IN ('true', 'TRUE'), false) AS is_flagged FROM feed_backlog) f
      ON f.delivered_by = d.delivered_by AND f.batch_date IN (d.batch_date, d.previous_date)
    WHERE d.previous_date IS NOT NULL
    GROUP BY d.delivered_by, d.batch_date, d.previous_date, platform_id, sponsor_id
)
SELECT delivered_by, batch_date, previous_date,
       count(*) FILTER (is_member AND flagged_before IS NULL) AS added,
       count(*) FILTER (is_member AND flagged_now IS NULL) AS dropped,
       count(*) FILTER (is_member AND flagged_now IS NOT NULL AND flagged_before IS NOT NULL) AS kept,
       count(*) FILTER (is_member AND flagged_now AND NOT flagged_before) AS newly_flagged,
       count(*) FILTER (is_member AND flagged_before AND NOT flagged_now) AS unflagged
FROM members
GROUP BY ALL
