-- Every manifest against the chunks present.
WITH l AS (SELECT manifest_name, unnest(chunks).filename AS chunk_file FROM manifests),
c AS (SELECT chunk_file, count(*) AS rows FROM observations GROUP BY chunk_file),
a AS (SELECT l.manifest_name, count(DISTINCT l.chunk_file) AS distinct_listed,
             count(DISTINCT CASE WHEN c.rows IS NULL THEN l.chunk_file END) AS failed,
             coalesce(sum(c.rows), 0) AS rows_read
      FROM l LEFT JOIN c ON l.chunk_file = c.chunk_file GROUP BY l.manifest_name)
SELECT m.manifest_name, m.manifest_name = (SELECT max(manifest_name) FROM manifests) AS is_latest,
  CAST(len(m.chunks) AS BIGINT) AS listed, coalesce(a.distinct_listed, 0) AS distinct_listed, coalesce(a.failed, 0) AS failed,
  CAST(coalesce(a.rows_read, 0) AS BIGINT) AS rows_read, m.total_rows, m.total_chunks,
  CAST(coalesce(a.rows_read, 0) AS BIGINT) = m.total_rows AS rows_match
FROM manifests m LEFT JOIN a ON m.manifest_name = a.manifest_name
