-- uses: backlog_replay
SELECT * FROM backlog_replay
