-- Catalog ids no log row refers to.
SELECT DISTINCT m.movie_id FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM watch_history w WHERE w.movie_id = m.movie_id)
