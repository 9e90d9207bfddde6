-- Churn per decile bin of own-production share, repeated edges merged.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  c AS (SELECT max(watch_date) - INTERVAL 14 DAY AS cutoff FROM clean),
  feat AS (SELECT clean.* FROM clean, c WHERE watch_date > c.cutoff - INTERVAL 30 DAY AND watch_date <= c.cutoff),
  pop AS (SELECT f.user_id, CASE WHEN EXISTS (SELECT 1 FROM clean l, c WHERE l.user_id = f.user_id AND l.watch_date > c.cutoff)
                                 THEN 0 ELSE 1 END AS churn
          FROM (SELECT DISTINCT user_id FROM feat) f),
  cat AS (
    SELECT * FROM movies
    QUALIFY row_number() OVER (PARTITION BY movie_id
                               ORDER BY (added_to_platform IS NULL) DESC, added_to_platform DESC, ingest_seq DESC) = 1),
  flag AS (
    SELECT movie_id, CASE
      WHEN is_original IS NULL THEN 0
      WHEN regexp_matches(trim(is_original), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        THEN trunc(CAST(trim(is_original) AS DOUBLE))
      WHEN lower(trim(is_original)) IN ('true', 't', 'yes', 'y') THEN 1 ELSE 0 END AS flag
    FROM cat),
  shares AS (
    SELECT pop.user_id, pop.churn, least(1.0, greatest(0.0, avg(coalesce(flag.flag, 0)))) AS original_share
    FROM pop JOIN feat USING (user_id) LEFT JOIN flag USING (movie_id) GROUP BY pop.user_id, pop.churn),
  e AS (SELECT list_sort(list_distinct(quantile_cont(original_share, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
        FROM shares),
  b AS (SELECT s.churn,
               len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < s.original_share))::INTEGER AS bin
        FROM shares s, e WHERE len(e.edges) > 1)
SELECT bin, count(*) AS users, avg(churn) AS churn_rate FROM b GROUP BY bin
