SELECT CAST(row_number() OVER (sponsor ORDER BY platform_id) AS INTEGER) AS line_no, *,
       count(*) OVER sponsor AS stored_rows
FROM status_current
WHERE sponsor_id IN (SELECT delivered_by FROM member_feed)
WINDOW sponsor AS (PARTITION BY sponsor_id)
QUALIFY line_no <= 20
