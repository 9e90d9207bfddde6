-- Missing or NaN age replaced by the exact median age of all records.
WITH m AS (SELECT median(age) AS m FROM subscribers WHERE age IS NOT NULL AND NOT isnan(age))
SELECT ingest_seq, user_id, CASE WHEN age IS NULL OR isnan(age) THEN m.m ELSE age END AS age
FROM subscribers, m
