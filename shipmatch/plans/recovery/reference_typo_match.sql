-- uses: open_items, numbered_parcels
SELECT *, count(*) OVER (PARTITION BY source_file, source_row) AS candidate_count
FROM (SELECT DISTINCT source_file, source_row, i.order_number, p.order_number AS typed_number, parcel_number
      FROM (FROM numbered_parcels ANTI JOIN numbered_lines USING (order_number)) p
      JOIN open_items i ON shipmentdetails_zipcode = recipient_zip
      WHERE damerau_levenshtein(p.order_number::VARCHAR, i.order_number::VARCHAR) = 1)
