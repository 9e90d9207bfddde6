-- Log rows lacking user, session or time, with the reason.
SELECT ingest_seq, session_id, user_id IS NULL AS missing_user, session_id IS NULL AS missing_session,
       watch_date IS NULL AS missing_time
FROM watch_history
WHERE user_id IS NULL OR session_id IS NULL OR watch_date IS NULL
