-- uses: batched_matches
SELECT shop_key, order_orderitemid, order_number, parcel_number, batch_no, batch_pos,
       row_number() OVER (PARTITION BY shop_key ORDER BY place) AS send_no,
       row_number() OVER (PARTITION BY shop_key, order_number ORDER BY place) AS order_turn
FROM batched_matches WHERE order_orderitemid IS NOT NULL AND parcel_number IS NOT NULL
