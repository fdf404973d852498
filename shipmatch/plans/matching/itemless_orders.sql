-- uses: shop_orders
SELECT shop_key, orderid, count(*) AS header_rows, max(datetimeorderplaced) AS datetimeorderplaced
FROM shop_orders ANTI JOIN order_lines USING (orderid) GROUP BY shop_key, orderid
