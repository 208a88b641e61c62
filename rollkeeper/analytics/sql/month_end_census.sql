-- uses: month_end_statuses
SELECT sponsor_id, month_start, status, count(*) AS members FROM month_end_statuses GROUP BY ALL
