WITH parsed AS (
    SELECT line_id, TRY_CAST(line_text AS JSON) AS item FROM feed_json_lines WHERE line_text <> ''
), valid AS (
    SELECT line_id, item, (item ->> 'transaction_date') AS date_text,
           try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS written_at
    FROM parsed
    WHERE json_type(item) = 'OBJECT'
      AND (date_text IS NULL OR year(written_at) > 0 AND strftime(written_at, '%Y-%m-%d %H:%M:%S') = date_text)
)
SELECT line_id, v.item IS NOT NULL AS is_valid, v.item ->> 'platform_id' AS platform_id,
       v.item ->> 'sponsor_id' AS sponsor_id, v.item ->> 'is_terminated' AS is_terminated,
       v.item ->> 'member_id' AS member_id, v.item ->> 'sub_client' AS sub_client,
       written_at AS transaction_date
FROM parsed LEFT JOIN valid v USING (line_id)
