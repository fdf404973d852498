-- uses: parsed_requests
SELECT shop_key, process_status_id, request_id, order_orderitemid,
       '/shared/process-status/' || process_status_id AS path
FROM parsed_requests WHERE accepted
QUALIFY row_number() OVER (PARTITION BY shop_key, process_status_id ORDER BY sent_at, request_id) = 1
