-- uses: export_records
WITH files AS (
  SELECT *, replace(coalesce(list_filter(regexp_split_to_array(text, '\r?\n'),
                                         lambda line: NOT regexp_full_match(line, '[ \t\r]*'))[1], ''),
                    '"', '') AS layout
  FROM export_texts
  LEFT JOIN (SELECT source_file, count(*) AS records FROM export_records GROUP BY ALL) USING (source_file)),
checked AS (
  SELECT *, list_filter(['parcel_number', 'parcel_reference1', 'recipient_zip'],
                        lambda name: NOT list_contains(string_split(layout, ';'), name)) AS missing
  FROM files)
SELECT layout, len(missing) = 0 AS usable, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       count(*) AS file_count, coalesce(sum(records), 0)::BIGINT AS record_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM checked GROUP BY layout, missing
