SELECT *, NULL::BIGINT AS last_change_id FROM order_headers ANTI JOIN order_changes USING (orderid)
UNION ALL
SELECT orderid, active_order, winkel, datetimeorderplaced, change_id FROM order_changes WHERE orderid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_kind <> 'delete'
