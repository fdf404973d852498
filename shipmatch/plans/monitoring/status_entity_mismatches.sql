-- uses: successful_lookups, processes
SELECT lookup_id, shop_key, process_status_id, entity_id, order_orderitemid AS submitted_item,
       CASE WHEN request_id IS NULL THEN 'unknown_process' WHEN entity_id IS NULL THEN 'no_entity'
            WHEN entity_id IS DISTINCT FROM order_orderitemid THEN 'other_entity' END AS problem
FROM successful_lookups LEFT JOIN processes USING (shop_key, process_status_id)
WHERE problem IS NOT NULL
