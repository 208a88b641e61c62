SELECT ['group', 'sponsor', 'total'][1 + grouping(sponsor_id) + grouping(sub_client)] AS grain,
       sponsor_id, sub_client, count(*) AS members,
       count(*) FILTER (status = 'claimed') AS n_claimed,
       count(*) FILTER (status = 'unclaimed') AS n_unclaimed,
       count(*) FILTER (status = 'terminated') AS n_terminated,
       count(*) FILTER (status IS NULL OR status NOT IN ('claimed', 'unclaimed', 'terminated')) AS n_other,
       n_claimed / nullif(n_claimed + n_unclaimed, 0) AS claim_rate
FROM status_current
GROUP BY ROLLUP (sponsor_id, sub_client)
