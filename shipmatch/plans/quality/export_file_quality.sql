-- uses: numbered_parcels
WITH files AS (
  SELECT source_file, count(*) AS record_count, count(*) - count(order_number) AS invalid_references,
         count(*) - count(parcel_number) AS missing_numbers, count(*) - count(recipient_zip) AS missing_postcodes,
         count(*) - count(DISTINCT (parcel_number, parcel_reference1, recipient_zip)) AS repeated_records
  FROM numbered_parcels GROUP BY ALL)
SELECT * EXCLUDE (p), (invalid_references - record_count * p) / nullif(sqrt(record_count * p * (1 - p)), 0) AS z_score,
       coalesce(z_score > 4, false) AS suspect
FROM (SELECT *, sum(invalid_references) OVER () / sum(record_count) OVER () AS p FROM files)
