-- uses: batched_matches
SELECT shop_key, batch_no, count(*)::INTEGER AS item_count,
       string_agg(coalesce(order_orderitemid, ''), ',' ORDER BY place) AS item_ids,
       string_agg(coalesce(parcel_number, ''), ',' ORDER BY place) AS parcel_numbers
FROM batched_matches GROUP BY ALL
