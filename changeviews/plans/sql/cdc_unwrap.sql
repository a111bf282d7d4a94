-- New row images of variant inserts, updates and snapshot reads.
WITH ev AS (
  SELECT DISTINCT "offset", "partition", "value" FROM db_changes
  WHERE regexp_extract(topic, '([^.]*)$', 1) = 'variants' AND "value" IS NOT NULL),
img AS (SELECT "offset", "value"->'after' AS r FROM ev WHERE "value"->>'op' IN ('r', 'c', 'u'))
SELECT "offset", r->>'variant_id' AS variant_id, r->>'product_id' AS product_id, r->>'upc' AS upc,
       r->>'inturn_variant_id' AS inturn_variant_id, r->>'description' AS description,
       CAST(r->>'position' AS INTEGER) AS position, r->>'created_by' AS created_by,
       CAST(r->>'created_at' AS BIGINT) AS created_at, CAST(r->>'updated_at' AS BIGINT) AS updated_at,
       CAST(r->>'deleted_at' AS BIGINT) AS deleted_at
FROM img
