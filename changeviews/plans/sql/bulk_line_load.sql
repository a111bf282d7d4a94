-- Bulk key:json lines as keyed topic records; lines without a colon give no row.
WITH cleaned AS (
  SELECT file, line_no, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t FROM load_lines)
SELECT split_part(regexp_extract(file, '([^/]*)$', 1), '-', 1) AS topic, file, line_no,
       substr(t, 1, strpos(t, ':') - 1) AS "key", substr(t, strpos(t, ':') + 1) AS "value"
FROM cleaned
WHERE t <> '' AND strpos(t, ':') > 0
