-- Each member's first enrolment, and the microseconds to its first claim from then on.
SELECT sponsor_id, enrolled_at,
       (SELECT epoch_us(min(h.transaction_date)) FROM status_history h
        WHERE h.platform_id = e.platform_id AND h.sponsor_id = e.sponsor_id AND h.status = 'claimed'
          AND h.transaction_date >= enrolled_at) - epoch_us(enrolled_at) AS micros
FROM (
    SELECT platform_id, sponsor_id, min(transaction_date) AS enrolled_at
    FROM status_history
    WHERE status = 'unclaimed' AND transaction_date IS NOT NULL
    GROUP BY ALL
) e
