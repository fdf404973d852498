SELECT 'submit' AS call_kind, request_id AS call_id, shop_key, order_orderitemid AS subject, sent_at AS called_at,
       http_status, elapsed_ms, run_id
FROM submit_responses
UNION
SELECT 'status', lookup_id, shop_key, process_status_id, asked_at, http_status, elapsed_ms, run_id
FROM status_responses
