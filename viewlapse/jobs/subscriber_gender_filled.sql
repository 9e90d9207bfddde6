-- Missing gender becomes 'Unknown'.
SELECT ingest_seq, user_id, coalesce(gender, 'Unknown') AS gender FROM subscribers
