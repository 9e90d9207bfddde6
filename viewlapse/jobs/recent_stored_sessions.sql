-- Last received record per session, of the sessions in the 30 days up to the latest one.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1
)
SELECT session_id, user_id, movie_id, watch_date, device_type,
       CASE WHEN isnan(watch_duration_minutes) THEN NULL ELSE watch_duration_minutes END AS watch_duration_minutes,
       progress_percentage, action, ingest_seq
FROM clean
WHERE watch_date > (SELECT max(watch_date) FROM clean) - INTERVAL 30 DAY
