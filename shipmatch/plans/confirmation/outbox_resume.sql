-- uses: shipment_match, parsed_requests
SELECT shop_key, order_orderitemid, order_number, parcel_number, count(request_id) AS attempts,
       if(attempts = 0, 'never_sent', 'failed') AS reason, max(sent_at) AS last_sent_at,
       last(http_status ORDER BY sent_at, request_id) AS last_http_status
FROM shipment_match LEFT JOIN parsed_requests USING (shop_key, order_orderitemid)
WHERE order_orderitemid IS NOT NULL AND parcel_number IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(process_status_id) = 0
