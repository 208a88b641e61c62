-- uses: status_entries
WITH starts AS (
    SELECT * FROM status_entries
    WINDOW entries AS (PARTITION BY platform_id, sponsor_id ORDER BY transaction_date)
    QUALIFY row_number() OVER entries = 1 OR lag(status) OVER entries IS DISTINCT FROM status
)
SELECT platform_id, sponsor_id, CAST(row_number() OVER periods AS INTEGER) AS period_no, status,
       transaction_date AS valid_from, lead(transaction_date) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY platform_id, sponsor_id ORDER BY transaction_date)
