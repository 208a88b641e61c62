WITH members AS (
    SELECT sponsor_id,
           (SELECT min(h.transaction_date) FROM status_history h
            WHERE h.platform_id = s.platform_id AND h.sponsor_id = s.sponsor_id AND h.status = 'terminated'
              AND h.transaction_date > started_at AND h.transaction_date < TIMESTAMP '2024-01-01') AS ended_at,
           started_at
    FROM (
        SELECT platform_id, sponsor_id, min(transaction_date) AS started_at
        FROM status_history
        WHERE status IN ('claimed', 'unclaimed') AND transaction_date < TIMESTAMP '2024-01-01'
        GROUP BY ALL
    ) s
), durations AS (
    SELECT *, CAST((epoch_us(coalesce(ended_at, TIMESTAMP '2024-01-01')) - epoch_us(started_at))
                   // 86400000000 AS INTEGER) AS duration_days
    FROM members
), steps AS (
    SELECT sponsor_id, duration_days,
           (SELECT count(*) FROM durations other
            WHERE other.sponsor_id = d.sponsor_id AND other.duration_days >= d.duration_days) AS at_risk,
           count(*) AS ended
    FROM durations d
    WHERE ended_at IS NOT NULL
    GROUP BY sponsor_id, duration_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY sponsor_id ORDER BY duration_days) AS survival
FROM steps
