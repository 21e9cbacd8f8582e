-- Rows of the latest manifest, once per listed position of their chunk.
WITH m AS (SELECT * FROM manifests WHERE manifest_name = (SELECT max(manifest_name) FROM manifests)),
l AS (SELECT CAST(generate_subscripts(chunks, 1) - 1 AS INT) AS position, unnest(chunks).filename AS chunk_file FROM m)
SELECT o.ingest_seq, l.position, o.chunk_file, o.province_name, o.obs_time
FROM observations o JOIN l ON o.chunk_file = l.chunk_file
