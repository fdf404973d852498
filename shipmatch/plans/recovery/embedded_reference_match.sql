-- uses: open_items, numbered_parcels
SELECT DISTINCT source_file, source_row, i.order_number, parcel_number, parcel_reference1
FROM (SELECT *, unnest(regexp_extract_all(parcel_reference1, '[0-9]+')) AS digits
      FROM numbered_parcels WHERE order_number IS NULL AND parcel_reference1 NOT ILIKE '%retour%')
JOIN open_items i ON i.order_number = try_cast(digits AS BIGINT) AND shipmentdetails_zipcode = recipient_zip
