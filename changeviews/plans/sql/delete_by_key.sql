-- The current variants table without the variants whose last accepted log record deletes them.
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
vrec AS (SELECT DISTINCT "partition", "offset", "key", "value" AS v FROM variant_records WHERE "key" IS NOT NULL),
vlast AS (
  SELECT "key", status, row_number() OVER (PARTITION BY "key" ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM (SELECT *, CASE WHEN v IS NULL OR regexp_full_match(v, '\s*(null)?\s*') THEN 'tombstone' WHEN NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'rejected' WHEN list_has_all(['id', 'sku', 'productId', 'productTitle', 'companyId', 'attributes', 'upc', 'inturnVariantId', 'position', 'description', 'options', 'pricing'], json_keys(v)) AND coalesce(json_type(v, '$.id'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.sku'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.productId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.productTitle'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.companyId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.upc'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.inturnVariantId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.description'), '') NOT IN ('OBJECT', 'ARRAY') AND (json_type(v, '$.position') IS NULL OR json_type(v, '$.position') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(v, '$.position') = 'VARCHAR' AND regexp_full_match(v->>'position', '[+-]?[0-9]+'))) AND (coalesce(json_type(v, '$.attributes'), 'NULL') = 'NULL' OR (json_type(v, '$.attributes') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(v, '$.attributes[*]') AS VARCHAR[]), lambda a: json_type(a) = 'NULL' OR (json_type(a) = 'OBJECT' AND list_has_all(['label', 'inturnType', 'value'], json_keys(a)) AND coalesce(json_type(a, '$.label'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(a, '$.inturnType'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(a, '$.value'), '') NOT IN ('OBJECT', 'ARRAY')))), true))) AND (coalesce(json_type(v, '$.options'), 'NULL') = 'NULL' OR (json_type(v, '$.options') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(v, '$.options[*]') AS VARCHAR[]), lambda o: json_type(o) = 'NULL' OR (json_type(o) = 'OBJECT' AND list_has_all(['productOptionId', 'productOptionValueId', 'inturnType', 'name', 'type', 'value'], json_keys(o)) AND coalesce(json_type(o, '$.productOptionId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(o, '$.productOptionValueId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(o, '$.inturnType'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(o, '$.name'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(o, '$.type'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(o, '$.value'), '') NOT IN ('OBJECT', 'ARRAY')))), true))) AND (coalesce(json_type(v, '$.pricing'), 'NULL') = 'NULL' OR (json_type(v, '$.pricing') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(v, '$.pricing[*]') AS VARCHAR[]), lambda m: json_type(m) = 'NULL' OR (json_type(m) = 'OBJECT' AND list_has_all(['marketId', 'marketName', 'currencyCode', 'prices'], json_keys(m)) AND coalesce(json_type(m, '$.marketId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(m, '$.marketName'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(m, '$.currencyCode'), '') NOT IN ('OBJECT', 'ARRAY') AND (coalesce(json_type(m, '$.prices'), 'NULL') = 'NULL' OR (json_type(m, '$.prices') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(m, '$.prices[*]') AS VARCHAR[]), lambda q: json_type(q) = 'NULL' OR (json_type(q) = 'OBJECT' AND list_has_all(['priceTypeId', 'priceDescription', 'amount'], json_keys(q)) AND coalesce(json_type(q, '$.priceTypeId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(q, '$.priceDescription'), '') NOT IN ('OBJECT', 'ARRAY') AND (json_type(q, '$.amount') IS NULL OR json_type(q, '$.amount') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(q, '$.amount') = 'VARCHAR' AND regexp_full_match(q->>'amount', '[+-]?[0-9]+')))))), true)))))), true))) THEN 'ok' ELSE 'rejected' END AS status FROM vrec) WHERE status <> 'rejected'),
deleted AS (SELECT "key" FROM vlast WHERE rn = 1 AND status = 'tombstone')
SELECT r->>'variant_id' AS variant_id, r->>'product_id' AS product_id, r->>'upc' AS upc,
       r->>'inturn_variant_id' AS inturn_variant_id, r->>'description' AS description,
       CAST(r->>'position' AS INTEGER) AS position, r->>'created_by' AS created_by,
       CAST(r->>'created_at' AS BIGINT) AS created_at, CAST(r->>'updated_at' AS BIGINT) AS updated_at,
       CAST(r->>'deleted_at' AS BIGINT) AS deleted_at
FROM cur
WHERE tbl = 'variants' AND pkv NOT IN (SELECT "key" FROM deleted)
