-- uses: status_intervals
SELECT p.sponsor_id, CAST(date_trunc('month', p.valid_from) AS DATE) AS month_start,
       p.period_no = 1 AS is_first, earlier.status AS old_status, p.status AS new_status, count(*) AS n,
       avg(epoch_us(p.valid_from) - epoch_us(earlier.valid_from)) / 86400e6 AS mean_days
FROM status_intervals p
LEFT JOIN status_intervals earlier
  ON earlier.platform_id = p.platform_id AND earlier.sponsor_id = p.sponsor_id
 AND earlier.period_no = p.period_no - 1
GROUP BY ALL
