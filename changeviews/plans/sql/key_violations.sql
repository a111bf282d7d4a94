-- Primary and unique keys held by more than one current catalog row.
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
SELECT 'products' AS "table", 'product_id' AS key_columns, [r->>'product_id'] AS key_values, count(*) AS n
FROM cur WHERE tbl = 'products' AND r->>'product_id' IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'products' AS "table", 'company_id,sku' AS key_columns, [r->>'company_id', r->>'sku'] AS key_values, count(*) AS n
FROM cur WHERE tbl = 'products' AND r->>'company_id' IS NOT NULL AND r->>'sku' IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'options' AS "table", 'option_id' AS key_columns, [r->>'option_id'] AS key_values, count(*) AS n
FROM cur WHERE tbl = 'options' AND r->>'option_id' IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'options' AS "table", 'inturn_type' AS key_columns, [r->>'inturn_type'] AS key_values, count(*) AS n
FROM cur WHERE tbl = 'options' AND r->>'inturn_type' IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'product_option_values' AS "table", 'product_option_value_id' AS key_columns, [r->>'product_option_value_id'] AS key_values, count(*) AS n
FROM cur WHERE tbl = 'product_option_values' AND r->>'product_option_value_id' IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'product_option_values' AS "table", 'product_id,option_id,value' AS key_columns, [r->>'product_id', r->>'option_id', r->>'value'] AS key_values, count(*) AS n
FROM cur WHERE tbl = 'product_option_values' AND r->>'product_id' IS NOT NULL AND r->>'option_id' IS NOT NULL AND r->>'value' IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'variants' AS "table", 'variant_id' AS key_columns, [r->>'variant_id'] AS key_values, count(*) AS n
FROM cur WHERE tbl = 'variants' AND r->>'variant_id' IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'variant_product_option_values' AS "table", 'variant_product_option_value_id' AS key_columns, [r->>'variant_product_option_value_id'] AS key_values, count(*) AS n
FROM cur WHERE tbl = 'variant_product_option_values' AND r->>'variant_product_option_value_id' IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'variant_product_option_values' AS "table", 'variant_id,product_option_value_id' AS key_columns, [r->>'variant_id', r->>'product_option_value_id'] AS key_values, count(*) AS n
FROM cur WHERE tbl = 'variant_product_option_values' AND r->>'variant_id' IS NOT NULL AND r->>'product_option_value_id' IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'package_variants' AS "table", 'package_variant_id' AS key_columns, [r->>'package_variant_id'] AS key_values, count(*) AS n
FROM cur WHERE tbl = 'package_variants' AND r->>'package_variant_id' IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'package_variants' AS "table", 'package_id,variant_id' AS key_columns, [r->>'package_id', r->>'variant_id'] AS key_values, count(*) AS n
FROM cur WHERE tbl = 'package_variants' AND r->>'package_id' IS NOT NULL AND r->>'variant_id' IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'packages' AS "table", 'package_id' AS key_columns, [r->>'package_id'] AS key_values, count(*) AS n
FROM cur WHERE tbl = 'packages' AND r->>'package_id' IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
