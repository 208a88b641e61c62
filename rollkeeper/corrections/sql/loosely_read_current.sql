-- Each stored row with its platform id as it reads without padding, case and leading zeros.
SELECT *,
       ltrim(translate(trim(platform_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '0')
           AS person
FROM status_current
