-- uses: winning_pairs
SELECT *, row_number() OVER (PARTITION BY shop_key
                             ORDER BY datetimeorderplaced DESC NULLS LAST, orderid, order_orderitemid) - 1 AS place,
       place // 100 AS batch_no, (place % 100)::INTEGER AS batch_pos
FROM winning_pairs
