-- uses: shop_orders, numbered_lines
SELECT shop_key, order_number, datetimeorderplaced, numbered_lines.* EXCLUDE (order_number)
FROM numbered_lines JOIN shop_orders USING (orderid)
