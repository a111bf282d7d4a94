-- Index error messages that fit one delimited column; quotes around a field are removed.
WITH ev AS (SELECT DISTINCT "partition", "offset", ts, "value" FROM sink_errors
            WHERE "value" IS NOT NULL AND "value" <> '')
SELECT "partition", "offset", ts,
       CASE WHEN starts_with("value", '"')
            THEN replace(regexp_extract("value", '^"((?:[^"]|"")*)"$', 1), '""', '"')
            ELSE "value" END AS msg
FROM ev
WHERE CASE WHEN starts_with("value", '"') THEN regexp_matches("value", '^"((?:[^"]|"")*)"$')
           ELSE strpos("value", ',') = 0 END
