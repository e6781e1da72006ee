-- The newest write to each row id.
SELECT * EXCLUDE (batch_id, write_seq), batch_id, write_seq
FROM index_writes
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY batch_id DESC, write_seq DESC) = 1
