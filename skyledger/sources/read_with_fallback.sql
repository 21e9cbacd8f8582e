-- History rows with their copies in the latest snapshot, or once each from the file when it has none.
WITH m AS (SELECT * FROM manifests WHERE manifest_name = (SELECT max(manifest_name) FROM manifests)),
l AS (SELECT unnest(chunks).filename AS chunk_file FROM m),
s AS (SELECT o.ingest_seq, count(*) AS copies FROM observations o JOIN l ON o.chunk_file = l.chunk_file GROUP BY o.ingest_seq)
SELECT ingest_seq, copies, 'snapshot' AS source FROM s
UNION ALL
SELECT ingest_seq, 1 AS copies, 'file' AS source FROM observations WHERE NOT EXISTS (SELECT 1 FROM s)
