-- The index after the waiting writes, with what became of each document.
SELECT w.* EXCLUDE (batch_id, write_seq),
       if(row_id IN (SELECT row_id FROM index_docs), 'replaced', 'inserted') AS outcome,
       batch_id, write_count
FROM {{stream_upsert_restart}} w
JOIN (SELECT row_id, count(DISTINCT write_seq) AS write_count FROM index_writes GROUP BY row_id)
    USING (row_id)
UNION ALL BY NAME
SELECT * EXCLUDE (indexed_at), 'kept' AS outcome, 0 AS write_count
FROM index_docs ANTI JOIN index_writes USING (row_id)
