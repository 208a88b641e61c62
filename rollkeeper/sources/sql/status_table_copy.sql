SELECT * FROM status_current
