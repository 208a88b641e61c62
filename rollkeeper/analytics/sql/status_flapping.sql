-- uses: status_intervals
WITH bursts AS (
    SELECT *, count(*) OVER (
        PARTITION BY platform_id, sponsor_id ORDER BY valid_from
        RANGE BETWEEN INTERVAL 60 DAYS PRECEDING AND CURRENT ROW) AS burst
    FROM status_intervals
    WHERE period_no > 1
)
SELECT platform_id, sponsor_id, count(*) AS flips, max(burst) AS peak_burst,
       first(valid_from ORDER BY burst DESC, valid_from) AS peak_at
FROM bursts
GROUP BY ALL
HAVING peak_burst >= 4
