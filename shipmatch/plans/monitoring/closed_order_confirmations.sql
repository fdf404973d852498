-- uses: parsed_requests
SELECT request_id, orderid, shop_key, order_orderitemid, sent_at, change_id, changed_at,
       CASE WHEN change_kind = 'delete' THEN 'deleted' WHEN active_order IS NOT TRUE THEN 'closed' END AS order_state
FROM parsed_requests JOIN order_lines USING (order_orderitemid) JOIN order_changes USING (orderid)
WHERE accepted AND changed_at <= sent_at
QUALIFY row_number() OVER (PARTITION BY request_id, orderid ORDER BY changed_at DESC, change_id DESC) = 1
    AND order_state IS NOT NULL
