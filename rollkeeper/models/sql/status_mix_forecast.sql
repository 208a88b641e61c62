-- uses: month_end_statuses
WITH RECURSIVE month_ends AS (
    SELECT *, CASE WHEN status IN ('claimed', 'unclaimed', 'terminated') THEN status ELSE 'other' END AS state
    FROM month_end_statuses
), observed AS (
    SELECT a.sponsor_id, a.state AS source, b.state AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.sponsor_id, a.state) AS rate
    FROM month_ends a
    JOIN month_ends b
      ON a.platform_id = b.platform_id AND a.sponsor_id = b.sponsor_id
     AND b.month_start = a.month_start + INTERVAL 1 MONTH
    WHERE year(b.month_start) = 2023
    GROUP BY a.sponsor_id, a.state, b.state
), states AS (
    SELECT DISTINCT sponsor_id, unnest(['claimed', 'unclaimed', 'terminated', 'other']) AS source
    FROM status_current
), rates AS (
    SELECT * FROM observed
    UNION ALL
    SELECT sponsor_id, source, source, 1 FROM states ANTI JOIN observed USING (sponsor_id, source)
), projected AS (
    SELECT sponsor_id, 0 AS months_ahead,
           CASE WHEN status IN ('claimed', 'unclaimed', 'terminated') THEN status ELSE 'other' END AS state,
           CAST(count(*) AS DOUBLE) AS members
    FROM status_current
    GROUP BY ALL
    UNION ALL
    SELECT p.sponsor_id, months_ahead + 1, target, sum(members * rate)
    FROM projected p JOIN rates r ON r.sponsor_id = p.sponsor_id AND r.source = p.state
    WHERE months_ahead < 12
    GROUP BY p.sponsor_id, months_ahead, target
)
SELECT sponsor_id, CAST(months_ahead AS INTEGER) AS months_ahead, state, coalesce(members, 0) AS expected_members
FROM (SELECT sponsor_id, unnest(range(1, 13)) AS months_ahead, source AS state FROM states)
LEFT JOIN projected USING (sponsor_id, months_ahead, state)
