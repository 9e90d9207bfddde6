-- Per-class precision, recall, F1 and support, with accuracy, macro and weighted averages.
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
  o AS (SELECT count(*) FILTER (WHERE churn = 1 AND predicted = 1) AS tp,
               count(*) FILTER (WHERE churn = 0 AND predicted = 1) AS fp,
               count(*) FILTER (WHERE churn = 1 AND predicted = 0) AS fn,
               count(*) FILTER (WHERE churn = 0 AND predicted = 0) AS tn FROM scored),
  k AS (
    SELECT '0' AS label, CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS precision,
           CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS recall,
           CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2.0 * tn / (2 * tn + fn + fp) END AS f1,
           tn + fp AS support FROM o
    UNION ALL
    SELECT '1', CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END,
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END,
           tp + fn FROM o)
SELECT label, precision, recall, f1, support FROM k
UNION ALL SELECT 'accuracy', NULL, NULL, (SELECT (tp + tn) / (tp + tn + fp + fn) FROM o), (SELECT sum(support) FROM k)
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM k
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM k
