-- uses: shipment_match, changed_headers
WITH rematched AS (
  SELECT shop_key, order_orderitemid, l.order_number, parcel_number
  FROM changed_headers JOIN storefront_shops USING (winkel) JOIN numbered_lines l USING (orderid)
  JOIN numbered_parcels p
    ON l.order_number = p.order_number AND shipmentdetails_zipcode IS NOT DISTINCT FROM recipient_zip
  WHERE active_order
  QUALIFY row_number() OVER (PARTITION BY shop_key, order_orderitemid
                             ORDER BY datetimeorderplaced DESC NULLS LAST, orderid, source_file, source_row) = 1)
SELECT shop_key, order_orderitemid,
       CASE WHEN o.order_number IS NULL THEN 'add' WHEN n.order_number IS NULL THEN 'withdraw' ELSE 'change' END
         AS correction,
       o.order_number AS old_order_number, o.parcel_number AS old_parcel_number,
       n.order_number AS new_order_number, n.parcel_number AS new_parcel_number
FROM (FROM shipment_match WHERE order_orderitemid IS NOT NULL AND parcel_number IS NOT NULL) o
FULL JOIN (FROM rematched WHERE order_orderitemid IS NOT NULL AND parcel_number IS NOT NULL) n
  USING (shop_key, order_orderitemid)
WHERE o.order_number IS DISTINCT FROM n.order_number OR o.parcel_number IS DISTINCT FROM n.parcel_number
