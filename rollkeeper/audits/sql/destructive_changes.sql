-- uses: changed_status
SELECT platform_id, sponsor_id, status AS old_status, new_status,
       status IS NOT NULL AND new_status IS NULL AS loses_status,
       concat(cw_user_id, cw_user_identity_id, cw_user_uuid) <> '' AS loses_account
FROM status_current
JOIN (SELECT platform_id, sponsor_id, min(status) AS new_status FROM changed_status GROUP BY ALL)
USING (platform_id, sponsor_id)
WHERE loses_status OR loses_account
