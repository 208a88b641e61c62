SELECT *, CASE WHEN EXISTS (
    SELECT 1 FROM status_history later
    WHERE later.platform_id = h.platform_id AND later.sponsor_id = h.sponsor_id
      AND later.transaction_date > h.transaction_date AND later.transaction_date < TIMESTAMP '2023-01-01')
    THEN 'archive' ELSE 'active' END AS tier
FROM status_history h
