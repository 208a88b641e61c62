-- uses: status_intervals
WITH eligible AS (
    SELECT platform_id, sponsor_id, CAST(day AS DATE) AS day
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY) days(day)
    JOIN status_intervals
      ON valid_from < day + INTERVAL 1 DAY AND coalesce(valid_to, 'infinity') >= day + INTERVAL 1 DAY
    WHERE status IN ('claimed', 'unclaimed')
),
-- The day after the year closes a gap that lasts until its end.
steps AS (
    SELECT *, day - lag(day, 1, DATE '2022-12-31') OVER (PARTITION BY platform_id, sponsor_id ORDER BY day) - 1 AS gap
    FROM (SELECT * FROM eligible UNION SELECT platform_id, sponsor_id, DATE '2024-01-01' FROM eligible)
)
SELECT platform_id, sponsor_id, count(*) - 1 AS eligible_days, count(*) FILTER (gap > 0) AS gaps,
       CAST(max(gap) AS INTEGER) AS longest_gap_days,
       bool_or(day = DATE '2023-12-31') AND gaps <= 1 AND longest_gap_days <= 45 AS is_continuous
FROM steps
GROUP BY platform_id, sponsor_id
