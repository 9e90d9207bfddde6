-- Shares of picture qualities among the window sessions whose quality is known.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  cut AS (SELECT max(watch_date) - INTERVAL 14 DAY AS c FROM clean),
  win AS (SELECT clean.*, c FROM clean, cut WHERE watch_date > c - INTERVAL 30 DAY AND watch_date <= c),
  kept AS (SELECT DISTINCT user_id FROM clean, cut WHERE watch_date > c),
  pop AS (SELECT DISTINCT user_id, c, CASE WHEN user_id IN (SELECT user_id FROM kept) THEN 0 ELSE 1 END AS churn FROM win)
SELECT user_id, coalesce(count(*) FILTER (WHERE quality = 'HD') / nullif(count(quality), 0), 0) AS quality_share_hd,
       coalesce(count(*) FILTER (WHERE quality = '4K') / nullif(count(quality), 0), 0) AS quality_share_4k,
       coalesce(count(*) FILTER (WHERE quality = 'SD') / nullif(count(quality), 0), 0) AS quality_share_sd,
       coalesce(count(*) FILTER (WHERE quality = 'Ultra HD') / nullif(count(quality), 0), 0) AS quality_share_ultra_hd
FROM win GROUP BY user_id
