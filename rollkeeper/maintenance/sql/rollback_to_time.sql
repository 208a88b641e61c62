-- uses: ranked_history
SELECT *, false AS is_restored
FROM status_current
WHERE transaction_date IS NULL OR transaction_date < TIMESTAMP '2023-07-01'
UNION ALL
SELECT h.* EXCLUDE (place), true
FROM ranked_history h JOIN status_current c USING (platform_id, sponsor_id)
WHERE h.transaction_date < TIMESTAMP '2023-07-01' AND c.transaction_date >= TIMESTAMP '2023-07-01'
QUALIFY row_number() OVER (PARTITION BY platform_id, sponsor_id ORDER BY place) = 1
