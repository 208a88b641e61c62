-- One run, the other system's writes, and a second run. 'terminated' sorts before 'unclaimed'.
-- uses: changed_status, last_queued_writes
WITH job_rows AS (
    SELECT platform_id, sponsor_id, 'process_engine' AS created_by, '' AS cw_user_id, '' AS cw_user_identity_id,
           '' AS cw_user_uuid, 'ev-1' AS event_id, member_id, '' AS solr_query, NULL AS status, sub_client,
           TIMESTAMP '2024-01-01' AS transaction_date
    FROM member_feed
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, sponsor_id ORDER BY member_id NULLS LAST, sub_client NULLS LAST) = 1
),
first_run AS (
    SELECT j.* REPLACE (c.status AS status)
    FROM job_rows j
    JOIN (SELECT platform_id, sponsor_id, min(status) AS status FROM changed_status GROUP BY ALL) c
        USING (platform_id, sponsor_id)
),
between_runs AS (
    SELECT * EXCLUDE (step)
    FROM (SELECT *, 0 AS step FROM status_current
          UNION ALL SELECT *, 1 FROM first_run
          UNION ALL SELECT *, 2 FROM last_queued_writes)
    QUALIFY step = max(step) OVER (PARTITION BY platform_id, sponsor_id)
),
judged_again AS (
    SELECT platform_id, sponsor_id, status,
           CASE WHEN is_terminated IN ('true', 'TRUE') THEN 'terminated'
                WHEN is_terminated IS NOT NULL AND status IN ('claimed', 'unclaimed', 'terminated') THEN status
           END AS derived
    FROM member_feed JOIN between_runs USING (platform_id, sponsor_id)
),
second_run AS (
    SELECT j.* REPLACE ('ev-2' AS event_id, c.derived AS status, TIMESTAMP '2024-03-01' AS transaction_date)
    FROM job_rows j
    JOIN (SELECT platform_id, sponsor_id, min(derived) AS derived
          FROM judged_again WHERE derived IS DISTINCT FROM status GROUP BY ALL) c USING (platform_id, sponsor_id)
)
SELECT * FROM second_run
UNION ALL
SELECT * FROM between_runs ANTI JOIN second_run USING (platform_id, sponsor_id)
