-- uses: open_items, numbered_parcels
-- DuckDB measures edits in bytes, so each pair's other characters are first mapped to unused one-byte ones.
WITH pairs AS (
  SELECT DISTINCT source_file, source_row, parcel_number, i.order_number, datetimeorderplaced,
         trim(regexp_replace(lower(recipient_name), ' +', ' ', 'g'), ' ') AS label,
         trim(regexp_replace(lower(concat(shipmentdetails_firstname, ' ', shipmentdetails_surname)),
                             ' +', ' ', 'g'), ' ') AS name
  FROM numbered_parcels p JOIN open_items i ON shipmentdetails_zipcode = recipient_zip
  WHERE p.order_number IS NULL AND datetimeorderplaced BETWEEN landed_at - INTERVAL 14 DAY AND landed_at),
measured AS (
  SELECT *, regexp_replace(label || name, '[[:ascii:]]', '', 'g') AS wide,
         levenshtein(translate(label, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                     translate(name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INTEGER AS name_distance
  FROM pairs WHERE label <> '' AND name <> '')
SELECT source_file, source_row, parcel_number, order_number, name_distance
FROM measured WHERE name_distance <= 2
QUALIFY row_number() OVER (PARTITION BY source_file, source_row
                           ORDER BY name_distance, datetimeorderplaced DESC, order_number) = 1
