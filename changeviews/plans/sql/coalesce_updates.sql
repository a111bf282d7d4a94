-- Last accepted record per key within each 500 ms commit interval, tombstones kept.
WITH
vrec AS (SELECT DISTINCT "partition", "offset", ts, "key", "value" AS v FROM variant_records WHERE "key" IS NOT NULL),
vlast AS (
  SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM (SELECT *, CASE WHEN v IS NULL OR regexp_full_match(v, '\s*(null)?\s*') THEN 'tombstone' WHEN NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'rejected' WHEN list_has_all(['id', 'sku', 'productId', 'productTitle', 'companyId', 'attributes', 'upc', 'inturnVariantId', 'position', 'description', 'options', 'pricing'], json_keys(v)) AND coalesce(json_type(v, '$.id'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.sku'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.productId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.productTitle'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.companyId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.upc'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.inturnVariantId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.description'), '') NOT IN ('OBJECT', 'ARRAY') AND (json_type(v, '$.position') IS NULL OR json_type(v, '$.position') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(v, '$.position') = 'VARCHAR' AND regexp_full_match(v->>'position', '[+-]?[0-9]+'))) AND (coalesce(json_type(v, '$.attributes'), 'NULL') = 'NULL' OR (json_type(v, '$.attributes') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(v, '$.attributes[*]') AS VARCHAR[]), lambda a: json_type(a) = 'NULL' OR (json_type(a) = 'OBJECT' AND list_has_all(['label', 'inturnType', 'value'], json_keys(a)) AND coalesce(json_type(a, '$.label'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(a, '$.inturnType'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(a, '$.value'), '') NOT IN ('OBJECT', 'ARRAY')))), true))) AND (coalesce(json_type(v, '$.options'), 'NULL') = 'NULL' OR (json_type(v, '$.options') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(v, '$.options[*]') AS VARCHAR[]), lambda o: json_type(o) = 'NULL' OR (json_type(o) = 'OBJECT' AND list_has_all(['productOptionId', 'productOptionValueId', 'inturnType', 'name', 'type', 'value'], json_keys(o)) AND coalesce(json_type(o, '$.productOptionId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(o, '$.productOptionValueId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(o, '$.inturnType'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(o, '$.name'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(o, '$.type'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(o, '$.value'), '') NOT IN ('OBJECT', 'ARRAY')))), true))) AND (coalesce(json_type(v, '$.pricing'), 'NULL') = 'NULL' OR (json_type(v, '$.pricing') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(v, '$.pricing[*]') AS VARCHAR[]), lambda m: json_type(m) = 'NULL' OR (json_type(m) = 'OBJECT' AND list_has_all(['marketId', 'marketName', 'currencyCode', 'prices'], json_keys(m)) AND coalesce(json_type(m, '$.marketId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(m, '$.marketName'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(m, '$.currencyCode'), '') NOT IN ('OBJECT', 'ARRAY') AND (coalesce(json_type(m, '$.prices'), 'NULL') = 'NULL' OR (json_type(m, '$.prices') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(m, '$.prices[*]') AS VARCHAR[]), lambda q: json_type(q) = 'NULL' OR (json_type(q) = 'OBJECT' AND list_has_all(['priceTypeId', 'priceDescription', 'amount'], json_keys(q)) AND coalesce(json_type(q, '$.priceTypeId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(q, '$.priceDescription'), '') NOT IN ('OBJECT', 'ARRAY') AND (json_type(q, '$.amount') IS NULL OR json_type(q, '$.amount') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(q, '$.amount') = 'VARCHAR' AND regexp_full_match(q->>'amount', '[+-]?[0-9]+')))))), true)))))), true))) THEN 'ok' ELSE 'rejected' END AS status FROM vrec) WHERE status <> 'rejected'),
prec AS (SELECT DISTINCT "partition", "offset", ts, "key", "value" AS v FROM package_records WHERE "key" IS NOT NULL),
plast AS (
  SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM (SELECT *, CASE WHEN v IS NULL OR regexp_full_match(v, '\s*(null)?\s*') THEN 'tombstone' WHEN NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'rejected' WHEN list_has_all(['id', 'title', 'inturnPackageId', 'type', 'unitsPerPackage', 'variants'], json_keys(v)) AND v->>'id' IS NOT NULL AND coalesce(json_type(v, '$.id'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.title'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.inturnPackageId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.type'), '') NOT IN ('OBJECT', 'ARRAY') AND (json_type(v, '$.unitsPerPackage') IS NULL OR json_type(v, '$.unitsPerPackage') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(v, '$.unitsPerPackage') = 'VARCHAR' AND regexp_full_match(v->>'unitsPerPackage', '[+-]?[0-9]+'))) AND (coalesce(json_type(v, '$.variants'), 'NULL') = 'NULL' OR (json_type(v, '$.variants') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(v, '$.variants[*]') AS VARCHAR[]), lambda e: json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT' AND list_has_all(['variantId', 'ratio'], json_keys(e)) AND coalesce(json_type(e, '$.variantId'), '') NOT IN ('OBJECT', 'ARRAY') AND (json_type(e, '$.ratio') IS NULL OR json_type(e, '$.ratio') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(e, '$.ratio') = 'VARCHAR' AND regexp_full_match(e->>'ratio', '[+-]?[0-9]+')))))), true))) THEN 'ok' ELSE 'rejected' END AS status FROM prec) WHERE status <> 'rejected'),
rec AS (
  SELECT DISTINCT "partition", "offset", ts, "key", "value" FROM quantity_records
  WHERE "key" IS NOT NULL AND "value" IS NOT NULL
    AND NOT regexp_full_match("value", '\s*(null)?\s*')),
obj AS (
  SELECT *, json_type("value", '$.quantity') AS qkind FROM rec
  WHERE json_valid("value") AND json_type("value") = 'OBJECT'
    AND list_has_all(['packageId', 'groupId', 'quantity'], json_keys("value"))),
ok AS (
  SELECT "partition", "offset", ts, "key", "value", "value"->>'packageId' AS packageId, "value"->>'groupId' AS groupId,
         CASE WHEN qkind IS NULL OR qkind = 'NULL' THEN 0
              WHEN qkind = 'VARCHAR' THEN CAST("value"->>'quantity' AS BIGINT)
              ELSE CAST(trunc(CAST("value"->>'quantity' AS DOUBLE)) AS BIGINT) END AS quantity
  FROM obj
  WHERE "value"->>'groupId' IS NOT NULL
    AND coalesce(json_type("value", '$.groupId'), '') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type("value", '$.packageId'), '') NOT IN ('OBJECT', 'ARRAY')
    AND (qkind IS NULL OR qkind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
         OR (qkind = 'VARCHAR' AND regexp_full_match("value"->>'quantity', '[+-]?[0-9]+')))),
qacc AS (
  SELECT "partition", "offset", ts, "key", "value" FROM ok
  UNION ALL
  SELECT DISTINCT "partition", "offset", ts, "key", "value" FROM quantity_records
  WHERE "key" IS NOT NULL AND "value" IS NOT NULL AND regexp_full_match("value", '\s*(null)?\s*')),
accepted AS (
  SELECT 'variant_records' AS log, "key", "partition", "offset", ts, v AS "value" FROM vlast
  UNION ALL
  SELECT 'package_records', "key", "partition", "offset", ts, v FROM plast
  UNION ALL
  SELECT 'quantity_records', "key", "partition", "offset", ts, "value" FROM qacc),
windowed AS (
  SELECT *, make_timestamp(CAST(floor((epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) / 500000) AS BIGINT) * 500000 + epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) AS window_start FROM accepted),
last AS (
  SELECT *, row_number() OVER (PARTITION BY log, "key", window_start ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM windowed)
SELECT log, "key", window_start, "partition", "offset", "value" FROM last WHERE rn = 1
