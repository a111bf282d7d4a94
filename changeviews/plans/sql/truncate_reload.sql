-- Row counts of the seven catalog tables reloaded from their snapshot reads.
WITH tables(tbl, pos) AS (VALUES
  ('products', 1), ('options', 2), ('product_option_values', 3), ('variants', 4),
  ('variant_product_option_values', 5), ('package_variants', 6), ('packages', 7)),
ev AS (
  SELECT DISTINCT topic, "partition", "offset", "value" FROM db_changes WHERE "value" IS NOT NULL),
snap AS (
  SELECT regexp_extract(topic, '([^.]*)$', 1) AS tbl FROM ev WHERE "value"->>'op' = 'r')
SELECT t.tbl AS "table", count(s.tbl) AS "rows"
FROM tables t LEFT JOIN snap s ON s.tbl = t.tbl
GROUP BY t.tbl
