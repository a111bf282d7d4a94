-- Flattened variant change events: a delete becomes its old row flagged as deleted.
WITH ev AS (
  SELECT DISTINCT "offset", "partition", "value" FROM db_changes
  WHERE regexp_extract(topic, '([^.]*)$', 1) = 'variants' AND "value" IS NOT NULL),
img AS (
  SELECT "offset", "value"->>'op' AS op, "value"->'source' AS src,
         CASE WHEN "value"->>'op' = 'd' THEN "value"->'before' ELSE "value"->'after' END AS r
  FROM ev)
SELECT "offset", r->>'variant_id' AS variant_id, r->>'product_id' AS product_id, r->>'upc' AS upc,
       r->>'inturn_variant_id' AS inturn_variant_id, r->>'description' AS description,
       CAST(r->>'position' AS INTEGER) AS position, r->>'created_by' AS created_by,
       CAST(r->>'created_at' AS BIGINT) AS created_at, CAST(r->>'updated_at' AS BIGINT) AS updated_at,
       CAST(r->>'deleted_at' AS BIGINT) AS deleted_at,
       op = 'd' AS __deleted
FROM img
