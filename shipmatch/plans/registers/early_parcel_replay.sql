-- uses: match_candidates
SELECT shop_key, order_orderitemid, order_number, parcel_number, source_file, source_row,
       (epoch_us(datetimeorderplaced) - epoch_us(landed_at)) // 1_000_000 AS waited_seconds
FROM match_candidates JOIN parcels USING (source_file, source_row, parcel_number)
WHERE order_orderitemid IS NOT NULL
WINDOW item AS (PARTITION BY shop_key, order_orderitemid)
QUALIFY bool_and(coalesce(landed_at < datetimeorderplaced, false)) OVER item
    AND row_number() OVER (item ORDER BY datetimeorderplaced DESC, orderid, source_file, source_row) = 1
