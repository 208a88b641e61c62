-- Each member's write with the highest write_id.
SELECT * EXCLUDE (write_id)
FROM status_writes
WHERE platform_id IS NOT NULL AND sponsor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY platform_id, sponsor_id ORDER BY write_id DESC) = 1
