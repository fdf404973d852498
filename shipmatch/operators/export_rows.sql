-- uses: export_texts
-- Each token is one field with the separator after it. Row 0 is the header.
WITH tokens AS (
  SELECT source_file, landed_at, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
  FROM (SELECT *, regexp_extract_all(text || chr(10), '(?:"(?:[^"]|"")*")?[^;\n]*[;\n]') AS tokens FROM export_texts)),
fields AS (
  SELECT *, regexp_replace(token, '(;|\r?\n)$', '') AS field,
         count(*) FILTER (ends_with(token, chr(10))) OVER (
           PARTITION BY source_file ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
  FROM tokens),
lines AS (
  SELECT source_file, landed_at, line,
         list(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) ORDER BY place) AS fields
  FROM fields GROUP BY ALL HAVING NOT bool_and(regexp_full_match(token, '[ \t\r]*\n')))
SELECT source_file, landed_at, row_number() OVER file - 1 AS source_row, fields, first_value(fields) OVER file AS names
FROM lines WINDOW file AS (PARTITION BY source_file ORDER BY line)
QUALIFY list_has_all(names, ['parcel_number', 'parcel_reference1', 'recipient_zip'])
