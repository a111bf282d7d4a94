-- Package keys holding stock quantities but no current package, with the state of that package key.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", ts, "key", "value" FROM quantity_records
  WHERE "key" IS NOT NULL AND "value" IS NOT NULL
    AND NOT regexp_full_match("value", '\s*(null)?\s*')),
obj AS (
  SELECT *, json_type("value", '$.quantity') AS qkind FROM rec
  WHERE json_valid("value") AND json_type("value") = 'OBJECT'
    AND list_has_all(['packageId', 'groupId', 'quantity'], json_keys("value"))),
ok AS (
  SELECT "partition", "offset", ts, "key", "value"->>'packageId' AS packageId, "value"->>'groupId' AS groupId,
         CASE WHEN qkind IS NULL OR qkind = 'NULL' THEN 0
              WHEN qkind = 'VARCHAR' THEN CAST("value"->>'quantity' AS BIGINT)
              ELSE CAST(trunc(CAST("value"->>'quantity' AS DOUBLE)) AS BIGINT) END AS quantity
  FROM obj
  WHERE "value"->>'groupId' IS NOT NULL
    AND coalesce(json_type("value", '$.groupId'), '') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type("value", '$.packageId'), '') NOT IN ('OBJECT', 'ARRAY')
    AND (qkind IS NULL OR qkind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
         OR (qkind = 'VARCHAR' AND regexp_full_match("value"->>'quantity', '[+-]?[0-9]+')))),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "key", groupId ORDER BY "offset" DESC, "partition" DESC) AS rn FROM ok),
prec AS (
  SELECT DISTINCT "partition", "offset", "key", "value" AS v FROM package_records WHERE "key" IS NOT NULL),
pstatus AS (
  SELECT "partition", "offset", "key",
    CASE
      WHEN v IS NULL OR regexp_full_match(v, '\s*(null)?\s*') THEN 'tombstone'
      WHEN NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'rejected'
      WHEN NOT list_has_all(['id', 'title', 'inturnPackageId', 'type', 'unitsPerPackage', 'variants'], json_keys(v)) THEN 'rejected'
      WHEN v->>'id' IS NULL THEN 'rejected'
      WHEN NOT (coalesce(json_type(v, '$.id'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.title'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.inturnPackageId'), '') NOT IN ('OBJECT', 'ARRAY') AND coalesce(json_type(v, '$.type'), '') NOT IN ('OBJECT', 'ARRAY')) THEN 'rejected'
      WHEN NOT (json_type(v, '$.unitsPerPackage') IS NULL OR json_type(v, '$.unitsPerPackage') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
          OR (json_type(v, '$.unitsPerPackage') = 'VARCHAR' AND regexp_full_match(v->>'unitsPerPackage', '[+-]?[0-9]+'))) THEN 'rejected'
      WHEN coalesce(json_type(v, '$.variants'), 'NULL') NOT IN ('NULL', 'ARRAY') THEN 'rejected'
      WHEN json_type(v, '$.variants') = 'ARRAY' AND NOT coalesce(list_bool_and(list_transform(
             CAST(json_extract(v, '$.variants[*]') AS VARCHAR[]),
             lambda e: json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT'
                  AND list_has_all(['variantId', 'ratio'], json_keys(e))
                  AND coalesce(json_type(e, '$.variantId'), '') NOT IN ('OBJECT', 'ARRAY')
                  AND (json_type(e, '$.ratio') IS NULL OR json_type(e, '$.ratio') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                       OR (json_type(e, '$.ratio') = 'VARCHAR' AND regexp_full_match(e->>'ratio', '[+-]?[0-9]+')))))), true)
        THEN 'rejected'
      ELSE 'ok' END AS status
  FROM prec),
plast AS (
  SELECT "key", status, row_number() OVER (PARTITION BY "key" ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM pstatus WHERE status <> 'rejected'),
held AS (
  SELECT "key" AS package_key, CAST(count(*) AS INTEGER) AS n_groups, CAST(sum(quantity) AS BIGINT) AS total
  FROM ranked WHERE rn = 1 GROUP BY "key")
SELECT h.package_key, h.n_groups, h.total, CASE WHEN l.status = 'tombstone' THEN 'deleted' ELSE 'never' END AS state
FROM held h LEFT JOIN plast l ON l."key" = h.package_key AND l.rn = 1
WHERE l.status IS NULL OR l.status <> 'ok'
