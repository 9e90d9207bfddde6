-- Exact ROC-AUC of the score recency_days / 30, ties counting half.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  c AS (SELECT max(watch_date) - INTERVAL 14 DAY AS cutoff FROM clean),
  agg AS (
    SELECT s.user_id,
           max(s.watch_date) FILTER (WHERE s.watch_date <= c.cutoff) AS last_watch,
           count(*) FILTER (WHERE s.watch_date > c.cutoff - INTERVAL 30 DAY AND s.watch_date <= c.cutoff) AS sessions_30d,
           count(*) FILTER (WHERE s.watch_date > c.cutoff) AS after_cutoff,
           any_value(c.cutoff) AS cutoff
    FROM clean s, c GROUP BY s.user_id),
  users AS (
    SELECT user_id, sessions_30d, CASE WHEN after_cutoff = 0 THEN 1 ELSE 0 END AS churn,
           floor(epoch_us(cutoff - last_watch) / 86400000000.0)::INTEGER AS recency_days
    FROM agg WHERE sessions_30d > 0),
  scored AS (SELECT *, recency_days / 30.0 AS score, CASE WHEN recency_days / 30.0 > 0.5 THEN 1 ELSE 0 END AS predicted
             FROM users),
  pos AS (SELECT score FROM scored WHERE churn = 1),
  neg AS (SELECT score FROM scored WHERE churn = 0)
SELECT CASE WHEN (SELECT count(*) FROM pos) = 0 OR (SELECT count(*) FROM neg) = 0 THEN NULL ELSE
       (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
        FROM pos p, neg n) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
