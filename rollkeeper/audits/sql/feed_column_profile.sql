SELECT delivered_by, column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
       count(DISTINCT value) AS distinct_count,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM (
    SELECT delivered_by,
           unnest(['platform_id', 'sponsor_id', 'is_terminated', 'member_id', 'sub_client']) AS column_name,
           unnest([platform_id, sponsor_id, is_terminated, member_id, sub_client]) AS value
    FROM member_feed
)
GROUP BY ALL
