-- uses: loosely_read_feed, loosely_read_current
WITH live AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM loosely_read_feed f WHERE f.person = c.person AND f.delivered_by = c.sponsor_id) AS is_omitted
    FROM loosely_read_current c
    WHERE status IN ('claimed', 'unclaimed')
      AND (transaction_date IS NULL OR transaction_date <= (
          SELECT max(f.transaction_date) FROM member_feed f WHERE f.delivered_by = c.sponsor_id))
),
full_lists AS (SELECT sponsor_id FROM live GROUP BY ALL HAVING count(*) FILTER (is_omitted) * 10 <= count(*))
SELECT * EXCLUDE (person, is_omitted)
         REPLACE ('terminated' AS status, 'process_engine' AS created_by, 'correction-1' AS event_id,
                  TIMESTAMP '2024-01-01' AS transaction_date)
FROM live SEMI JOIN full_lists USING (sponsor_id)
WHERE is_omitted
