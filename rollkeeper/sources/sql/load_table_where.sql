SELECT * FROM status_history
WHERE transaction_date >= TIMESTAMP '2023-01-01' AND (status = 'terminated' OR created_by <> 'member_portal')
