SELECT * EXCLUDE (batch_date), min(batch_date) AS batch_date FROM feed_backlog GROUP BY ALL
