-- uses: order_numbers
SELECT order_number, order_lines.*
FROM order_lines JOIN order_numbers USING (orderid)
WHERE order_number IS NOT NULL
