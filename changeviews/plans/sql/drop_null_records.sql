-- Distinct records of the entity logs that tables use: no null keys, no null quantity values.
SELECT DISTINCT 'variant_records' AS log, "partition", "offset", ts, "key", "value"
FROM variant_records WHERE "key" IS NOT NULL
UNION ALL
SELECT DISTINCT 'package_records', "partition", "offset", ts, "key", "value"
FROM package_records WHERE "key" IS NOT NULL
UNION ALL
SELECT DISTINCT 'quantity_records', "partition", "offset", ts, "key", "value"
FROM quantity_records WHERE "key" IS NOT NULL AND "value" IS NOT NULL
