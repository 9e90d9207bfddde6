-- First received record per exact e-mail text; NULL e-mails form one group.
SELECT ingest_seq, user_id, email FROM subscribers
QUALIFY row_number() OVER (PARTITION BY email ORDER BY ingest_seq) = 1
