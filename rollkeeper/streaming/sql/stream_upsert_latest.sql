SELECT * EXCLUDE (write_id)
FROM (SELECT * FROM status_writes UNION ALL SELECT NULL, * FROM status_current)
WHERE platform_id IS NOT NULL AND sponsor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY platform_id, sponsor_id ORDER BY transaction_date DESC NULLS LAST, write_id DESC NULLS LAST) = 1
