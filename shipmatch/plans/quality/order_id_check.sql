-- uses: order_numbers, shop_orders
SELECT orderid, if(is_integer, 'overflow', 'not_integer') AS reason, line_rows,
       orderid IN (SELECT orderid FROM shop_orders WHERE orderid IS NOT NULL) AS blocking
FROM (SELECT orderid, count(*) AS line_rows FROM order_lines GROUP BY ALL) JOIN order_numbers USING (orderid)
WHERE order_number IS NULL
