-- uses: storefront_shops
SELECT shop_key, orderid, winkel, datetimeorderplaced
FROM order_headers JOIN storefront_shops USING (winkel)
WHERE active_order
