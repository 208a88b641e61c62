-- uses: stream_status_changes
WITH ended AS (
    SELECT sponsor_id, batch_date, batch_date - CAST(min(transaction_date) AS DATE) AS days
    FROM stream_status_changes JOIN feed_backlog USING (platform_id, sponsor_id, batch_date)
    WHERE old_status IN ('claimed', 'unclaimed') AND new_status = 'terminated' AND is_terminated IN ('true', 'TRUE')
    GROUP BY platform_id, sponsor_id, batch_date
)
SELECT sponsor_id, batch_date, count(*) AS terminations,
       count(*) FILTER (days IS NULL) AS undated,
       count(*) FILTER (days > 0) AS late,
       CAST(coalesce(sum(days) FILTER (days > 0), 0) AS BIGINT) AS excess_days,
       CAST(coalesce(max(days) FILTER (days > 0), 0) AS INTEGER) AS longest_days
FROM ended
GROUP BY ALL
