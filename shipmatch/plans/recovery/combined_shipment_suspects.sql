-- uses: shipment_match
WITH shipped AS (
  SELECT shop_key, order_number, min(parcel_number) AS parcel_number
  FROM shipment_match WHERE parcel_number IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT shop_key, u.order_number, c.order_number AS companion_order_number, parcel_number,
         abs(epoch_us(u.datetimeorderplaced) - epoch_us(c.datetimeorderplaced)) AS gap
  FROM (FROM open_items ANTI JOIN numbered_parcels USING (order_number)) u
  JOIN (FROM open_items JOIN shipped USING (shop_key, order_number)) c
    USING (shop_key, shipmentdetails_zipcode, shipmentdetails_firstname, shipmentdetails_surname))
SELECT shop_key, order_number, companion_order_number, gap // 1_000_000 AS gap_seconds, parcel_number
FROM pairs WHERE gap <= 86_400_000_000
QUALIFY row_number() OVER (PARTITION BY shop_key, order_number ORDER BY gap, companion_order_number) = 1
