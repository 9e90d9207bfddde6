-- Clean sessions per non-null player action.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1)
SELECT action, count(*) AS sessions FROM clean WHERE action IS NOT NULL GROUP BY action
