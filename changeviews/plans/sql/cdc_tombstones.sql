-- Flattened variant changes plus one row for each tombstone, keyed from the event key.
WITH ev AS (
  SELECT DISTINCT "offset", "partition", "value" FROM db_changes
  WHERE regexp_extract(topic, '([^.]*)$', 1) = 'variants' AND "value" IS NOT NULL),
img AS (
  SELECT "offset", "value"->>'op' AS op,
         CASE WHEN "value"->>'op' = 'd' THEN "value"->'before' ELSE "value"->'after' END AS r
  FROM ev),
tomb AS (
  SELECT DISTINCT "offset", "partition", "key" FROM db_changes
  WHERE regexp_extract(topic, '([^.]*)$', 1) = 'variants' AND "value" IS NULL)
SELECT "offset", false AS tombstone, r->>'variant_id' AS variant_id, r->>'product_id' AS product_id,
       r->>'upc' AS upc, r->>'inturn_variant_id' AS inturn_variant_id, r->>'description' AS description,
       CAST(r->>'position' AS INTEGER) AS position, r->>'created_by' AS created_by,
       CAST(r->>'created_at' AS BIGINT) AS created_at, CAST(r->>'updated_at' AS BIGINT) AS updated_at,
       CAST(r->>'deleted_at' AS BIGINT) AS deleted_at, op = 'd' AS __deleted
FROM img
UNION ALL
SELECT "offset", true, "key"->>'variant_id', NULL, NULL, NULL, NULL, CAST(NULL AS INTEGER), NULL,
       CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN)
FROM tomb
