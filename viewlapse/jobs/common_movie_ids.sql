-- Title ids found in both the catalog and the log.
SELECT movie_id FROM movies INTERSECT SELECT movie_id FROM watch_history
