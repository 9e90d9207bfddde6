-- Every log row joined to the current version of its title, with ratios.
WITH cat AS (
    SELECT movie_id, title, content_type, genre_primary, genre_secondary, release_year,
           CASE WHEN duration_minutes > 0 AND NOT isnan(duration_minutes) THEN duration_minutes END AS duration_minutes,
           rating, language, country_of_origin, imdb_rating, is_original
    FROM movies
    QUALIFY row_number() OVER (PARTITION BY movie_id
                               ORDER BY (added_to_platform IS NULL) DESC, added_to_platform DESC, ingest_seq DESC) = 1),
  w AS (
    SELECT session_id, user_id, movie_id, watch_date, device_type,
           CASE WHEN isnan(watch_duration_minutes) THEN NULL ELSE watch_duration_minutes END AS watch_duration_minutes,
           CASE WHEN isnan(progress_percentage) THEN NULL ELSE progress_percentage END AS progress_percentage,
           action, quality, location_country, is_download,
           CASE WHEN isnan(user_rating) THEN NULL ELSE user_rating END AS user_rating, ingest_seq
    FROM watch_history)
SELECT w.*, cat.* EXCLUDE (movie_id),
       CASE WHEN w.progress_percentage / 100.0 BETWEEN 0 AND 1 THEN w.progress_percentage / 100.0 END AS completion_rate,
       CASE WHEN cat.duration_minutes > 0 AND w.watch_duration_minutes / cat.duration_minutes BETWEEN 0 AND 3
            THEN w.watch_duration_minutes / cat.duration_minutes END AS watch_ratio
FROM w LEFT JOIN cat ON w.movie_id = cat.movie_id
