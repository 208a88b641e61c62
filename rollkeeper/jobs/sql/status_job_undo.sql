-- The table must be as if only the queued writes had ever been applied.
-- uses: upsert_current
SELECT * FROM upsert_current
