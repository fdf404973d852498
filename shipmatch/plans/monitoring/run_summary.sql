-- uses: calls, parsed_requests, successful_lookups
SELECT CASE WHEN c.run_id IS NULL THEN 'total' WHEN c.shop_key IS NULL THEN 'run' ELSE 'shop' END AS grain,
       c.run_id, c.shop_key, count(request_id) AS requests, count(r.process_status_id) AS accepted,
       count(DISTINCT order_orderitemid) AS distinct_items, count(*) FILTER (call_kind = 'status') AS lookups,
       count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status = 'FAILURE') AS failed,
       count(*) FILTER (status = 'PENDING') AS pending, min(called_at) AS started_at, max(called_at) AS ended_at
FROM calls c
LEFT JOIN parsed_requests r ON request_id = if(call_kind = 'submit', call_id, NULL)
LEFT JOIN successful_lookups ON lookup_id = if(call_kind = 'status', call_id, NULL)
GROUP BY ROLLUP (c.run_id, c.shop_key)
