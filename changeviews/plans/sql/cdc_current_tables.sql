-- Current rows of the seven catalog tables: key, and lsn and op of the last change.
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
cur AS (SELECT * FROM last WHERE rn = 1 AND op <> 'd')
SELECT tbl AS "table", pkv AS pk, lsn, op FROM cur
