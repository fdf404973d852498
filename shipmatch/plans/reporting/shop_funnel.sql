-- uses: shipment_match, parsed_requests, successful_lookups
WITH opened AS (SELECT DISTINCT shop_key, order_orderitemid FROM open_items WHERE order_orderitemid IS NOT NULL),
matched AS (
  FROM opened INTERSECT SELECT shop_key, order_orderitemid FROM shipment_match WHERE parcel_number IS NOT NULL),
submitted AS (FROM matched INTERSECT SELECT shop_key, order_orderitemid FROM submit_responses),
taken AS (FROM submitted INTERSECT SELECT shop_key, order_orderitemid FROM parsed_requests WHERE accepted),
confirmed AS (FROM taken INTERSECT SELECT shop_key, entity_id FROM successful_lookups WHERE status = 'SUCCESS')
SELECT shop_key,
       (SELECT count(*) FROM opened WHERE shop_key = s.shop_key) AS open_count,
       (SELECT count(*) FROM matched WHERE shop_key = s.shop_key) AS matched_count,
       (SELECT count(*) FROM submitted WHERE shop_key = s.shop_key) AS submitted_count,
       (SELECT count(*) FROM taken WHERE shop_key = s.shop_key) AS accepted_count,
       (SELECT count(*) FROM confirmed WHERE shop_key = s.shop_key) AS confirmed_count,
       (SELECT count(*) FROM confirmed WHERE shop_key = s.shop_key)
         / (SELECT nullif(count(*), 0) FROM opened WHERE shop_key = s.shop_key) AS confirmed_share
FROM enabled_shops s
