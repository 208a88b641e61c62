-- One status per member and instant of the history.
SELECT platform_id, sponsor_id, transaction_date, status
FROM status_history
WHERE transaction_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY platform_id, sponsor_id, transaction_date
    ORDER BY list_position(['terminated', 'claimed', 'unclaimed'], status) NULLS LAST, status NULLS LAST) = 1
