-- Each current package classified as loose, single or multi.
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
members AS (SELECT r->>'package_id' AS package_id, r->>'variant_id' AS variant_id,
                   CAST(r->>'ratio' AS BIGINT) AS ratio
            FROM cur WHERE tbl = 'package_variants'),
variants AS (SELECT pkv AS variant_id, r->>'product_id' AS product_id FROM cur WHERE tbl = 'variants'),
units AS (
  SELECT p.pkv AS package_id, CAST(coalesce(sum(m.ratio), 0) AS BIGINT) AS units
  FROM cur p LEFT JOIN members m ON m.package_id = p.pkv WHERE p.tbl = 'packages' GROUP BY p.pkv),
products AS (
  SELECT m.package_id, CAST(count(DISTINCT v.product_id) AS INTEGER) AS n_products
  FROM members m JOIN variants v ON v.variant_id = m.variant_id GROUP BY m.package_id)
SELECT u.package_id, u.units, coalesce(p.n_products, 0) AS n_products,
       CASE WHEN u.units <= 0 THEN NULL WHEN u.units = 1 THEN 'loose'
            WHEN coalesce(p.n_products, 0) > 1 THEN 'multi' ELSE 'single' END AS type
FROM units u LEFT JOIN products p ON p.package_id = u.package_id
