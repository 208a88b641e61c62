SELECT delivered_by, record_day, count(*) AS records,
       count(*) FILTER (is_terminated IN ('true', 'TRUE')) AS terminations,
       count(*) FILTER (is_terminated IS NULL) AS null_flags,
       count(*) FILTER (batch_date - record_day > 7) AS late_records
FROM (SELECT *, CAST(transaction_date AS DATE) AS record_day FROM feed_backlog)
WHERE record_day IS NOT NULL
GROUP BY ALL
