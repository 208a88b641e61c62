-- uses: status_intervals
SELECT sponsor_id, CAST(date_trunc('month', day) AS DATE) AS month_start, count(*) AS member_days,
       count(DISTINCT platform_id) AS members, count(*) / day(last_day(min(day))) AS member_months
FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY) days(day)
JOIN status_intervals
  ON valid_from < day + INTERVAL 1 DAY AND coalesce(valid_to, 'infinity') >= day + INTERVAL 1 DAY
WHERE status IN ('claimed', 'unclaimed')
GROUP BY sponsor_id, month_start
