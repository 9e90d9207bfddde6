-- Log rows carrying session, user and time, NaN measures as NULL.
SELECT session_id, user_id, movie_id, watch_date, device_type,
       CASE WHEN isnan(watch_duration_minutes) THEN NULL ELSE watch_duration_minutes END AS watch_duration_minutes,
       CASE WHEN isnan(progress_percentage) THEN NULL ELSE progress_percentage END AS progress_percentage,
       action, quality, location_country, is_download,
       CASE WHEN isnan(user_rating) THEN NULL ELSE user_rating END AS user_rating, ingest_seq
FROM watch_history
WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND watch_date IS NOT NULL
