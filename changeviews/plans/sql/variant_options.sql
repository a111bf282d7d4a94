-- Each current variant link resolved to its current option value and that value's option.
WITH pk(tbl, col) AS (VALUES
  ('products', 'product_id'), ('options', 'option_id'),
  ('product_option_values', 'product_option_value_id'), ('variants', 'variant_id'),
  ('variant_product_option_values', 'variant_product_option_value_id'),
  ('package_variants', 'package_variant_id'), ('packages', 'package_id')),
ev AS (SELECT DISTINCT topic, "partition", "offset", "value" FROM db_changes WHERE "value" IS NOT NULL),
flat AS (
  SELECT regexp_extract(topic, '([^.]*)$', 1) AS tbl, "offset", "partition", "value"->>'op' AS op,
         CAST("value"->'source'->>'lsn' AS BIGINT) AS lsn,
         CASE WHEN "value"->>'op' = 'd' THEN "value"->'before' ELSE "value"->'after' END AS r
  FROM ev),
keyed AS (
  SELECT f.*, json_extract_string(f.r, '$.' || pk.col) AS pkv FROM flat f JOIN pk ON f.tbl = pk.tbl),
last AS (
  SELECT *, row_number() OVER (PARTITION BY tbl, pkv ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM keyed WHERE pkv IS NOT NULL),
cur AS (SELECT * FROM last WHERE rn = 1 AND op <> 'd'),
links AS (SELECT r FROM cur WHERE tbl = 'variant_product_option_values'),
vals AS (SELECT r FROM cur WHERE tbl = 'product_option_values'),
opts AS (SELECT r FROM cur WHERE tbl = 'options')
SELECT l.r->>'variant_product_option_value_id' AS variant_product_option_value_id, l.r->>'variant_id' AS variant_id,
       v.r->>'product_option_value_id' AS product_option_value_id, v.r->>'option_id' AS option_id,
       o.r->>'name' AS name, o.r->>'inturn_type' AS inturn_type, o.r->>'type' AS type, v.r->>'value' AS value
FROM links l
JOIN vals v ON v.r->>'product_option_value_id' = l.r->>'product_option_value_id'
LEFT JOIN opts o ON o.r->>'option_id' = v.r->>'option_id'
