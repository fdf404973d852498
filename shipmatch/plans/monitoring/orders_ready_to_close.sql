-- uses: open_items, successful_lookups
SELECT shop_key, orderid, count(DISTINCT order_orderitemid) AS item_count, max(confirmed_at) AS completed_at
FROM open_items LEFT JOIN (
  SELECT shop_key, entity_id AS order_orderitemid, min(asked_at) AS confirmed_at
  FROM successful_lookups WHERE status = 'SUCCESS' GROUP BY ALL) USING (shop_key, order_orderitemid)
GROUP BY ALL HAVING bool_and(confirmed_at IS NOT NULL)
