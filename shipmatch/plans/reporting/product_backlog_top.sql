-- uses: unshipped_items
SELECT *, (row_number() OVER (PARTITION BY shop_key ORDER BY item_count DESC, order_ean))::INTEGER AS product_rank
FROM (SELECT shop_key, order_ean, count(DISTINCT order_orderitemid) AS item_count,
             count(DISTINCT order_number) AS order_count, min(datetimeorderplaced) AS oldest_placed_at
      FROM open_items SEMI JOIN (FROM unshipped_items WHERE reason = 'no_parcel') USING (shop_key, order_orderitemid)
      WHERE order_ean IS NOT NULL GROUP BY ALL)
QUALIFY product_rank <= 10
