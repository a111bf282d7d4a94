-- Every distinct change event tagged with the table it belongs to.
SELECT DISTINCT regexp_extract(topic, '([^.]*)$', 1) AS "table", "partition", "offset", ts, "key", "value"
FROM db_changes
