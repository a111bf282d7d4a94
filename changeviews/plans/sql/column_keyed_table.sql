-- The options table keyed by its option_id column: last flattened row per id, unless a delete.
WITH ev AS (
  SELECT DISTINCT "offset", "partition", "value" FROM db_changes
  WHERE regexp_extract(topic, '([^.]*)$', 1) = 'options' AND "value" IS NOT NULL),
img AS (
  SELECT "offset", "partition", "value"->>'op' AS op, CAST("value"->'source'->>'lsn' AS BIGINT) AS lsn,
         CASE WHEN "value"->>'op' = 'd' THEN "value"->'before' ELSE "value"->'after' END AS r
  FROM ev),
last AS (
  SELECT *, row_number() OVER (PARTITION BY r->>'option_id' ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM img WHERE r->>'option_id' IS NOT NULL)
SELECT r->>'option_id' AS option_id, r->>'name' AS name, r->>'inturn_type' AS inturn_type, r->>'type' AS type,
       make_timestamp(CAST(r->>'created_at' AS BIGINT)) AS created_at,
       make_timestamp(CAST(r->>'updated_at' AS BIGINT)) AS updated_at,
       make_timestamp(CAST(r->>'deleted_at' AS BIGINT)) AS deleted_at,
       lsn AS __lsn
FROM last WHERE rn = 1 AND op <> 'd'
