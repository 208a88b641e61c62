-- uses: delivery_history_rows
SELECT * FROM status_history
UNION ALL
SELECT * EXCLUDE (delivered_by) FROM delivery_history_rows WHERE delivered_by = '001'
