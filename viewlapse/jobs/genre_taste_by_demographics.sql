-- Share of each age group and gender that watches a genre, beside the share of all viewers.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  profile AS (SELECT * FROM subscribers QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq DESC) = 1),
  titles AS (SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY added_to_platform DESC NULLS FIRST, ingest_seq DESC) = 1),
  tastes AS (SELECT DISTINCT user_id, CASE WHEN isfinite(age::DOUBLE) THEN (floor(age / 10) * 10)::INTEGER END AS age_group,
                    coalesce(gender, 'Unknown') AS gender, genre_primary AS genre
             FROM clean JOIN titles USING (movie_id) JOIN profile USING (user_id) WHERE genre_primary IS NOT NULL),
  groups AS (SELECT age_group, gender, count(DISTINCT user_id) AS group_viewers FROM tastes GROUP BY ALL),
  genres AS (SELECT genre, count(*) / (SELECT count(DISTINCT user_id) FROM tastes) AS share FROM tastes GROUP BY genre),
  cells AS (SELECT g.age_group, g.gender, r.genre, group_viewers, share,
                   (SELECT count(*) FROM tastes t WHERE t.age_group IS NOT DISTINCT FROM g.age_group AND t.gender = g.gender AND t.genre = r.genre) AS genre_viewers
            FROM groups g CROSS JOIN genres r)
SELECT age_group, gender, genre, group_viewers, genre_viewers, genre_viewers / group_viewers AS reach, genre_viewers / group_viewers / share AS lift
FROM cells
