-- uses: judged_deliveries
SELECT rank() OVER (ORDER BY platform_id NULLS FIRST) AS sort_rank,
       platform_id, sponsor_id, delivered_by, member_id, is_terminated, status
FROM judged_deliveries
