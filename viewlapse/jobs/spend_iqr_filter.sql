-- Records whose spend lies within 1.5 IQR of the linearly interpolated quartiles.
WITH q AS (
  SELECT quantile_cont(monthly_spend, 0.25) AS q1, quantile_cont(monthly_spend, 0.75) AS q3
  FROM subscribers WHERE monthly_spend IS NOT NULL AND NOT isnan(monthly_spend))
SELECT ingest_seq, user_id, monthly_spend FROM subscribers, q
WHERE monthly_spend >= q1 - 1.5 * (q3 - q1) AND monthly_spend <= q3 + 1.5 * (q3 - q1)
  AND NOT isnan(monthly_spend)
