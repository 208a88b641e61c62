SELECT *, count(*) OVER (PARTITION BY platform_id, sponsor_id) AS candidates
FROM (SELECT DISTINCT * FROM status_writes WHERE platform_id IS NOT NULL AND sponsor_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY platform_id, sponsor_id
    ORDER BY list_position(['terminated', 'claimed', 'unclaimed'], status) NULLS LAST,
             member_id NULLS LAST, sub_client NULLS LAST, write_id) = 1
