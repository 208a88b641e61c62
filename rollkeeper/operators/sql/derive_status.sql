-- uses: judged_feed
SELECT * EXCLUDE (stored_status, is_stored) FROM judged_feed
