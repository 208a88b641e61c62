-- uses: judged_deliveries
SELECT delivered_by,
       CAST(row_number() OVER (
           PARTITION BY delivered_by
           ORDER BY platform_id NULLS FIRST, sponsor_id NULLS FIRST, status NULLS FIRST) AS INTEGER) AS line_no,
       platform_id, sponsor_id, status,
       count(*) OVER (PARTITION BY delivered_by) AS total_changes
FROM (SELECT DISTINCT delivered_by, platform_id, sponsor_id, status FROM judged_deliveries WHERE is_change)
QUALIFY line_no <= 20
