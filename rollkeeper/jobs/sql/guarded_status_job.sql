-- Each run writes only its own sponsor's members, so a held sponsor's rows simply stay as they were.
-- uses: all_sponsors_status_job, mass_termination_guard
WITH held AS (SELECT sponsor_id FROM mass_termination_guard WHERE is_held)
SELECT * FROM all_sponsors_status_job ANTI JOIN held USING (sponsor_id)
UNION ALL
SELECT * FROM status_current SEMI JOIN held USING (sponsor_id)
