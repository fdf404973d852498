-- uses: storefront_shops
SELECT winkel, active_headers, count(shop_key)::INTEGER AS shop_count,
       coalesce(string_agg(shop_key, ',' ORDER BY shop_key), '') AS shop_keys,
       CASE count(shop_key) WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'several' END AS coverage
FROM (SELECT winkel, count(*) AS active_headers FROM order_headers WHERE active_order GROUP BY ALL)
LEFT JOIN storefront_shops USING (winkel)
GROUP BY winkel, active_headers
