SELECT platform_id, sponsor_id, member_id, sub_client, status, transaction_date
FROM status_current c
WHERE status IN ('claimed', 'unclaimed')
  AND sponsor_id IN (SELECT delivered_by FROM member_feed)
  AND NOT EXISTS (
      SELECT 1 FROM member_feed f
      WHERE f.platform_id = c.platform_id AND f.sponsor_id = c.sponsor_id AND f.delivered_by = c.sponsor_id)
