-- Each feed record with its platform id and flag as they read without padding, case and leading zeros.
SELECT *,
       ltrim(translate(trim(platform_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '0')
           AS person,
       translate(trim(is_terminated, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM member_feed
