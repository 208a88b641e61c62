WITH loose AS (
    SELECT *, trim(sponsor_id, ' ') AS loose_sponsor,
           ltrim(translate(trim(platform_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '0')
               AS loose_platform
    FROM (
        SELECT DISTINCT platform_id, sponsor_id, false AS is_stored
        FROM member_feed ANTI JOIN status_current USING (platform_id, sponsor_id)
        UNION ALL
        SELECT platform_id, sponsor_id, true FROM status_current
    )
)
SELECT f.platform_id, f.sponsor_id, count(*) OVER delivered AS candidates,
       c.platform_id AS stored_platform_id, c.sponsor_id AS stored_sponsor_id
FROM loose f JOIN loose c USING (loose_platform, loose_sponsor)
WHERE NOT f.is_stored AND c.is_stored AND loose_platform <> ''
WINDOW delivered AS (PARTITION BY f.platform_id, f.sponsor_id)
QUALIFY row_number() OVER (delivered ORDER BY c.platform_id, c.sponsor_id) = 1
