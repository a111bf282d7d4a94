-- Epoch numbers of flattened variant changes as UTC wall-clock timestamps.
WITH ev AS (
  SELECT DISTINCT "offset", "partition", "value" FROM db_changes
  WHERE regexp_extract(topic, '([^.]*)$', 1) = 'variants' AND "value" IS NOT NULL),
img AS (
  SELECT "offset", "value"->'source' AS src,
         CASE WHEN "value"->>'op' = 'd' THEN "value"->'before' ELSE "value"->'after' END AS r
  FROM ev)
SELECT "offset", r->>'variant_id' AS variant_id,
       make_timestamp(CAST(r->>'created_at' AS BIGINT)) AS created_at,
       make_timestamp(CAST(r->>'updated_at' AS BIGINT)) AS updated_at,
       make_timestamp(CAST(r->>'deleted_at' AS BIGINT)) AS deleted_at,
       make_timestamp(CAST(src->>'ts_ms' AS BIGINT) * 1000) AS __ts_ms
FROM img
