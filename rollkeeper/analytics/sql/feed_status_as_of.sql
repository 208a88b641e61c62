WITH entries AS (
    SELECT platform_id, sponsor_id, transaction_date, status
    FROM (SELECT * FROM status_history UNION ALL SELECT * EXCLUDE (write_id) FROM status_writes)
    WHERE transaction_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, sponsor_id, transaction_date
        ORDER BY list_position(['terminated', 'claimed', 'unclaimed'], status) NULLS LAST, status NULLS LAST) = 1
), placed AS (
    SELECT f.platform_id, f.sponsor_id, f.batch_date, f.transaction_date, f.is_terminated,
           (SELECT max(e.transaction_date) FROM entries e
            WHERE e.platform_id = f.platform_id AND e.sponsor_id = f.sponsor_id
              AND e.transaction_date <= f.transaction_date) AS status_date,
           EXISTS (SELECT 1 FROM entries e
                   WHERE e.platform_id = f.platform_id AND e.sponsor_id = f.sponsor_id
                     AND e.transaction_date > f.transaction_date AND e.transaction_date < f.batch_date) AS is_overtaken
    FROM feed_backlog f
)
SELECT p.* EXCLUDE (status_date, is_overtaken), e.status AS status_then, status_date, is_overtaken
FROM placed p
LEFT JOIN entries e
  ON e.platform_id = p.platform_id AND e.sponsor_id = p.sponsor_id AND e.transaction_date = p.status_date
