-- uses: shipment_match, successful_lookups
SELECT lookup_id, s.shop_key,
       'tt_' || coalesce(shop_pattern, s.shop_key) || '_Mon Mar  2 06-00-00 2026.csv' AS report_name,
       entity_id, status, error_message, order_number, order_orderitemid, parcel_number
FROM successful_lookups s LEFT JOIN enabled_shops e ON s.shop_key = e.shop_key
LEFT JOIN shipment_match m ON s.shop_key = m.shop_key AND entity_id IS NOT DISTINCT FROM order_orderitemid
