-- uses: rebuild_current_from_history
SELECT platform_id, sponsor_id,
       CASE WHEN h.platform_id IS NULL THEN 'no_history'
            WHEN c.platform_id IS NULL THEN 'no_current'
            WHEN c.status IS DISTINCT FROM h.status THEN 'status_differs' END AS problem,
       c.status AS stored_status, c.transaction_date AS stored_date,
       h.status AS history_status, h.transaction_date AS history_date
FROM status_current c FULL JOIN rebuild_current_from_history h USING (platform_id, sponsor_id)
WHERE problem IS NOT NULL
