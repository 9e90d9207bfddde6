-- One version per title: undated first, then latest date, then last received.
SELECT movie_id, title, genre_primary, duration_minutes, is_original, added_to_platform, ingest_seq
FROM movies
QUALIFY row_number() OVER (PARTITION BY movie_id
                           ORDER BY (added_to_platform IS NULL) DESC, added_to_platform DESC, ingest_seq DESC) = 1
