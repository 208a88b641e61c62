WITH live AS (
    SELECT platform_id, sponsor_id, count(*) OVER (PARTITION BY sponsor_id) AS people
    FROM status_current
    WHERE status IN ('claimed', 'unclaimed')
)
SELECT a.sponsor_id AS sponsor_a, b.sponsor_id AS sponsor_b, count(*) AS shared,
       a.people AS people_a, b.people AS people_b, count(*) / (a.people + b.people - count(*)) AS jaccard
FROM live a JOIN live b ON a.platform_id = b.platform_id AND a.sponsor_id < b.sponsor_id
GROUP BY a.sponsor_id, b.sponsor_id, a.people, b.people
