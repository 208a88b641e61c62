-- For each member and batch date with a change: the state before it and the distinct changes, least first.
WITH RECURSIVE batches AS (
    SELECT platform_id, sponsor_id, batch_date, list(is_terminated) AS flags,
           row_number() OVER (PARTITION BY platform_id, sponsor_id ORDER BY batch_date) AS step
    FROM feed_backlog
    WHERE platform_id IS NOT NULL AND sponsor_id IS NOT NULL
    GROUP BY platform_id, sponsor_id, batch_date
), states AS (
    SELECT b.platform_id, b.sponsor_id, CAST(0 AS BIGINT) AS step, batch_date, true AS is_new,
           c.status AS old_status, CAST([] AS VARCHAR[]) AS changes,
           c.platform_id IS NOT NULL AS is_stored, c.status
    FROM batches b
    LEFT JOIN status_current c ON b.platform_id = c.platform_id AND b.sponsor_id = c.sponsor_id
    WHERE step = 1
    UNION ALL
    SELECT platform_id, sponsor_id, step, batch_date, NOT is_stored, status, changes, true,
           CASE WHEN len(changes) > 0 THEN changes[1] ELSE status END
    FROM (
        SELECT *, [nullif(candidate, 'none') FOR candidate IN ['claimed', 'terminated', 'unclaimed', 'none']
                   IF list_contains(derived, candidate)
                      AND (NOT is_stored OR nullif(candidate, 'none') IS DISTINCT FROM status)] AS changes
        FROM (
            SELECT b.*, s.is_stored, s.status,
                   [CASE WHEN flag IN ('true', 'TRUE') THEN 'terminated'
                         WHEN flag IS NULL THEN 'none'
                         WHEN NOT s.is_stored THEN 'unclaimed'
                         WHEN s.status IN ('claimed', 'unclaimed', 'terminated') THEN s.status
                         ELSE 'none' END FOR flag IN b.flags] AS derived
            FROM states s
            JOIN batches b ON b.platform_id = s.platform_id AND b.sponsor_id = s.sponsor_id AND b.step = s.step + 1
        )
    )
)
SELECT platform_id, sponsor_id, batch_date, is_new, old_status, changes FROM states WHERE len(changes) > 0
