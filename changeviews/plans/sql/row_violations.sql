-- Current catalog rows missing required values or holding an option type outside the allowed list.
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
checked AS (
SELECT 'products' AS tbl, pkv, list_sort(list_filter([CASE WHEN r->>'product_id' IS NULL THEN 'not_null:product_id' END, CASE WHEN r->>'title' IS NULL THEN 'not_null:title' END, CASE WHEN r->>'sku' IS NULL THEN 'not_null:sku' END, CASE WHEN r->>'attributes_values' IS NULL THEN 'not_null:attributes_values' END, CASE WHEN r->>'company_id' IS NULL THEN 'not_null:company_id' END, CASE WHEN r->>'created_by' IS NULL THEN 'not_null:created_by' END, CASE WHEN r->>'created_at' IS NULL THEN 'not_null:created_at' END], lambda x: x IS NOT NULL)) AS rules
FROM cur WHERE tbl = 'products'
UNION ALL
SELECT 'options' AS tbl, pkv, list_sort(list_filter([CASE WHEN r->>'option_id' IS NULL THEN 'not_null:option_id' END, CASE WHEN r->>'name' IS NULL THEN 'not_null:name' END, CASE WHEN r->>'inturn_type' IS NULL THEN 'not_null:inturn_type' END, CASE WHEN r->>'type' IS NULL THEN 'not_null:type' END, CASE WHEN r->>'created_at' IS NULL THEN 'not_null:created_at' END, CASE WHEN r->>'type' NOT IN ('INT', 'FLOAT', 'DECIMAL', 'STRING', 'DATETIME', 'BOOLEAN', 'JSON') THEN 'type_check' END], lambda x: x IS NOT NULL)) AS rules
FROM cur WHERE tbl = 'options'
UNION ALL
SELECT 'product_option_values' AS tbl, pkv, list_sort(list_filter([CASE WHEN r->>'product_option_value_id' IS NULL THEN 'not_null:product_option_value_id' END, CASE WHEN r->>'product_id' IS NULL THEN 'not_null:product_id' END, CASE WHEN r->>'option_id' IS NULL THEN 'not_null:option_id' END, CASE WHEN r->>'value' IS NULL THEN 'not_null:value' END, CASE WHEN r->>'position' IS NULL THEN 'not_null:position' END, CASE WHEN r->>'created_at' IS NULL THEN 'not_null:created_at' END], lambda x: x IS NOT NULL)) AS rules
FROM cur WHERE tbl = 'product_option_values'
UNION ALL
SELECT 'variants' AS tbl, pkv, list_sort(list_filter([CASE WHEN r->>'variant_id' IS NULL THEN 'not_null:variant_id' END, CASE WHEN r->>'product_id' IS NULL THEN 'not_null:product_id' END, CASE WHEN r->>'inturn_variant_id' IS NULL THEN 'not_null:inturn_variant_id' END, CASE WHEN r->>'description' IS NULL THEN 'not_null:description' END, CASE WHEN r->>'position' IS NULL THEN 'not_null:position' END, CASE WHEN r->>'created_by' IS NULL THEN 'not_null:created_by' END, CASE WHEN r->>'created_at' IS NULL THEN 'not_null:created_at' END], lambda x: x IS NOT NULL)) AS rules
FROM cur WHERE tbl = 'variants'
UNION ALL
SELECT 'variant_product_option_values' AS tbl, pkv, list_sort(list_filter([CASE WHEN r->>'variant_product_option_value_id' IS NULL THEN 'not_null:variant_product_option_value_id' END, CASE WHEN r->>'variant_id' IS NULL THEN 'not_null:variant_id' END, CASE WHEN r->>'product_option_value_id' IS NULL THEN 'not_null:product_option_value_id' END, CASE WHEN r->>'created_by' IS NULL THEN 'not_null:created_by' END, CASE WHEN r->>'created_at' IS NULL THEN 'not_null:created_at' END], lambda x: x IS NOT NULL)) AS rules
FROM cur WHERE tbl = 'variant_product_option_values'
UNION ALL
SELECT 'package_variants' AS tbl, pkv, list_sort(list_filter([CASE WHEN r->>'package_variant_id' IS NULL THEN 'not_null:package_variant_id' END, CASE WHEN r->>'package_id' IS NULL THEN 'not_null:package_id' END, CASE WHEN r->>'variant_id' IS NULL THEN 'not_null:variant_id' END, CASE WHEN r->>'ratio' IS NULL THEN 'not_null:ratio' END, CASE WHEN r->>'created_by' IS NULL THEN 'not_null:created_by' END, CASE WHEN r->>'created_at' IS NULL THEN 'not_null:created_at' END], lambda x: x IS NOT NULL)) AS rules
FROM cur WHERE tbl = 'package_variants'
UNION ALL
SELECT 'packages' AS tbl, pkv, list_sort(list_filter([CASE WHEN r->>'package_id' IS NULL THEN 'not_null:package_id' END, CASE WHEN r->>'inturn_package_id' IS NULL THEN 'not_null:inturn_package_id' END, CASE WHEN r->>'title' IS NULL THEN 'not_null:title' END, CASE WHEN r->>'created_by' IS NULL THEN 'not_null:created_by' END, CASE WHEN r->>'created_at' IS NULL THEN 'not_null:created_at' END], lambda x: x IS NOT NULL)) AS rules
FROM cur WHERE tbl = 'packages')
SELECT tbl AS "table", pkv AS pk, rules FROM checked WHERE len(rules) > 0
