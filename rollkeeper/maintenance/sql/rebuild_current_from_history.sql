-- uses: ranked_history
SELECT DISTINCT * EXCLUDE (place) FROM ranked_history WHERE place = 1
