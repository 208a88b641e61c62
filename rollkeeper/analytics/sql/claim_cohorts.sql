-- uses: claim_delays
SELECT sponsor_id, CAST(date_trunc('month', enrolled_at) AS DATE) AS cohort_month, count(*) AS members,
       count(*) FILTER (micros <= 7 * 86400000000) AS claimed_7d,
       count(*) FILTER (micros <= 30 * 86400000000) AS claimed_30d,
       count(*) FILTER (micros <= 90 * 86400000000) AS claimed_90d,
       count(micros) AS claimed_ever
FROM claim_delays
GROUP BY ALL
