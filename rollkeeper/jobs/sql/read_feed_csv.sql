WITH split AS (
    SELECT line_id,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){6}') AS is_well_formed,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM feed_csv_lines
    WHERE line_text NOT IN ('', 'platform_id,sponsor_id,is_terminated,member_id,sub_client,transaction_date')
), valid AS (
    SELECT line_id, fields, try_strptime(fields[6], '%Y-%m-%d %H:%M:%S') AS written_at
    FROM split
    WHERE is_well_formed
      AND (fields[6] IS NULL OR year(written_at) > 0 AND strftime(written_at, '%Y-%m-%d %H:%M:%S') = fields[6])
)
SELECT line_id, v.fields IS NOT NULL AS is_valid, v.fields[1] AS platform_id, v.fields[2] AS sponsor_id,
       v.fields[3] AS is_terminated, v.fields[4] AS member_id, v.fields[5] AS sub_client,
       written_at AS transaction_date
FROM split LEFT JOIN valid v USING (line_id)
