-- Log title ids unknown to the catalog, with the log rows using them.
SELECT w.movie_id, count(*) AS log_rows FROM watch_history w
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id IS NOT DISTINCT FROM w.movie_id)
GROUP BY w.movie_id
