-- uses: file_history_rows
SELECT * EXCLUDE (line_format) FROM file_history_rows WHERE line_format = 'csv'
