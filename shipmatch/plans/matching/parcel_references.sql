-- uses: numbered_parcels
SELECT source_file, source_row, parcel_number, recipient_zip, order_number,
       len(tokens)::INTEGER AS token_count, coalesce(array_to_string(tokens, ','), '') AS item_tokens
FROM (SELECT *, string_split(parcel_reference1, '_')[2:] AS tokens FROM numbered_parcels)
WHERE order_number IS NOT NULL
