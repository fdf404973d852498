-- uses: open_items, numbered_parcels
SELECT shop_key, orderid, i.order_number, order_orderitemid, datetimeorderplaced,
       parcel_number, recipient_zip, source_file, source_row
FROM open_items i JOIN numbered_parcels p
  ON i.order_number = p.order_number AND shipmentdetails_zipcode IS NOT DISTINCT FROM recipient_zip
