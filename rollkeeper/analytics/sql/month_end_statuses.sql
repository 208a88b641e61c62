-- Each member's status at the end of every month from 2021 to 2023.
-- uses: status_intervals
SELECT platform_id, sponsor_id, CAST(month AS DATE) AS month_start, status
FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2023-12-01', INTERVAL 1 MONTH) months(month)
JOIN status_intervals
  ON valid_from < month + INTERVAL 1 MONTH AND coalesce(valid_to, 'infinity') >= month + INTERVAL 1 MONTH
