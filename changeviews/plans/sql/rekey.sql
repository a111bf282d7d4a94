-- Option value change events rekeyed by their product id.
WITH ev AS (
  SELECT DISTINCT "offset", "partition", "value" FROM db_changes
  WHERE regexp_extract(topic, '([^.]*)$', 1) = 'product_option_values' AND "value" IS NOT NULL),
img AS (
  SELECT "offset", "value"->>'op' = 'd' AS deleted,
         CASE WHEN "value"->>'op' = 'd' THEN "value"->'before' ELSE "value"->'after' END AS r
  FROM ev)
SELECT "offset", r->>'product_id' AS new_key, r->>'product_option_value_id' AS product_option_value_id,
       r->>'option_id' AS option_id, r->>'value' AS value, deleted AS __deleted
FROM img
