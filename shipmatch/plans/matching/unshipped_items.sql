-- uses: shipment_match
WITH newest AS (
  SELECT *, bool_or(order_number IN (SELECT order_number FROM numbered_parcels WHERE order_number IS NOT NULL))
              OVER (PARTITION BY shop_key, order_orderitemid) AS labelled
  FROM open_items
  QUALIFY row_number() OVER (PARTITION BY shop_key, order_orderitemid
                             ORDER BY datetimeorderplaced DESC NULLS LAST, orderid) = 1)
SELECT i.shop_key, i.order_orderitemid, i.order_number, datetimeorderplaced,
       CASE WHEN i.order_orderitemid IS NULL THEN 'no_item_id'
            WHEN m.shop_key IS NOT NULL THEN 'no_parcel_number'
            WHEN labelled THEN 'postcode_differs'
            ELSE 'no_parcel' END AS reason
FROM newest i LEFT JOIN shipment_match m
  ON i.shop_key = m.shop_key AND i.order_orderitemid IS NOT DISTINCT FROM m.order_orderitemid
WHERE i.order_orderitemid IS NULL OR m.parcel_number IS NULL
