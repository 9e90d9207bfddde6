-- Current catalog version per title with runtime cleaned and an integer own-production flag.
SELECT movie_id, title, genre_primary,
       CASE WHEN duration_minutes > 0 AND NOT isnan(duration_minutes) THEN duration_minutes END AS duration_minutes,
       added_to_platform,
       CASE
         WHEN is_original IS NULL THEN 0
         WHEN regexp_matches(trim(is_original), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
           THEN trunc(CAST(trim(is_original) AS DOUBLE))
         WHEN lower(trim(is_original)) IN ('true', 't', 'yes', 'y') THEN 1 ELSE 0 END::BIGINT AS original_flag
FROM movies
QUALIFY row_number() OVER (PARTITION BY movie_id
                           ORDER BY (added_to_platform IS NULL) DESC, added_to_platform DESC, ingest_seq DESC) = 1
