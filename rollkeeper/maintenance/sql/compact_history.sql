SELECT *, count(*) AS copies FROM status_history GROUP BY ALL
