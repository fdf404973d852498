-- uses: enabled_shops
SELECT winkel, shop_key
FROM (SELECT winkel FROM order_headers UNION SELECT winkel FROM order_changes)
JOIN enabled_shops
  ON lower(winkel) LIKE regexp_replace(lower(shop_pattern), '(\\[%_\\])|(\\)', '\1\2\2', 'g') ESCAPE '\'
