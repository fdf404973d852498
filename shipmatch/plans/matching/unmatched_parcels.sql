-- uses: winning_pairs
SELECT source_file, source_row, parcel_number, parcel_reference1, order_number,
       CASE WHEN order_number IS NULL THEN 'invalid_reference'
            WHEN order_number NOT IN (SELECT order_number FROM numbered_lines) THEN 'unknown_order'
            WHEN order_number NOT IN (SELECT order_number FROM open_items) THEN 'order_not_open'
            WHEN NOT EXISTS (SELECT 1 FROM open_items i WHERE i.order_number = p.order_number
                             AND shipmentdetails_zipcode IS NOT DISTINCT FROM recipient_zip) THEN 'postcode_differs'
            ELSE 'superseded' END AS reason
FROM numbered_parcels p ANTI JOIN winning_pairs USING (source_file, source_row)
