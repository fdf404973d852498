-- uses: export_rows
SELECT source_file, source_row, landed_at,
       known[list_position(names, 'parcel_number')] AS parcel_number,
       known[list_position(names, 'parcel_reference1')] AS parcel_reference1,
       known[list_position(names, 'recipient_zip')] AS recipient_zip
FROM (SELECT *, list_transform(fields, lambda field: if(field IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, field)) AS known
      FROM export_rows WHERE source_row > 0)
