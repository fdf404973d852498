-- uses: shipment_match
SELECT shop_key, order_orderitemid, order_number, parcel_number, recipient_zip,
       upper(regexp_replace(recipient_zip, '[^A-Za-z0-9]', '', 'g')) AS clean_postcode
FROM open_items ANTI JOIN shipment_match USING (shop_key, order_orderitemid)
JOIN numbered_parcels USING (order_number)
WHERE order_orderitemid IS NOT NULL AND clean_postcode <> ''
  AND clean_postcode = upper(regexp_replace(shipmentdetails_zipcode, '[^A-Za-z0-9]', '', 'g'))
QUALIFY row_number() OVER (PARTITION BY shop_key, order_orderitemid
                           ORDER BY datetimeorderplaced DESC NULLS LAST, orderid, source_file, source_row) = 1
