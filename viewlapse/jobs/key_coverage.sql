-- Distinct title ids per side (NULL counted as one id), on both sides and on one side only.
WITH c AS (SELECT DISTINCT movie_id FROM movies),
     l AS (SELECT DISTINCT movie_id FROM watch_history),
     b AS (SELECT c.movie_id FROM c JOIN l ON c.movie_id IS NOT DISTINCT FROM l.movie_id)
SELECT (SELECT count(*) FROM c) AS catalog_ids, (SELECT count(*) FROM l) AS log_ids,
       (SELECT count(*) FROM b) AS common_ids,
       (SELECT count(*) FROM c) - (SELECT count(*) FROM b) AS catalog_only,
       (SELECT count(*) FROM l) - (SELECT count(*) FROM b) AS log_only
