-- uses: loosely_read_feed, loosely_read_current
WITH unmistakable AS (
    SELECT * FROM loosely_read_current
    QUALIFY count(*) OVER (PARTITION BY person, trim(sponsor_id, ' ')) = 1 AND person <> '' AND member_id <> ''
),
records AS (
    SELECT f.*, c.platform_id IS NULL AS is_unstored,
           word IN ('true', 't', 'yes', 'y', '1') AND is_terminated NOT IN ('true', 'TRUE') AS is_missed
    FROM loosely_read_feed f
    LEFT JOIN status_current c ON f.platform_id = c.platform_id AND f.sponsor_id = c.sponsor_id
)
SELECT f.delivered_by, f.member_id,
       coalesce(c.platform_id, f.platform_id) AS platform_id, coalesce(c.sponsor_id, f.sponsor_id) AS sponsor_id,
       CASE WHEN is_missed THEN 'true' ELSE f.is_terminated END AS is_terminated,
       f.platform_id AS delivered_platform_id, f.sponsor_id AS delivered_sponsor_id, f.is_terminated AS delivered_flag
FROM records f
LEFT JOIN unmistakable c
  ON is_unstored AND f.person = c.person AND f.member_id = c.member_id
     AND trim(f.sponsor_id, ' ') = trim(c.sponsor_id, ' ')
WHERE is_missed OR c.platform_id IS NOT NULL
