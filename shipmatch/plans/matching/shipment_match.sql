-- uses: winning_pairs
SELECT shop_key, order_orderitemid, order_number, parcel_number FROM winning_pairs
