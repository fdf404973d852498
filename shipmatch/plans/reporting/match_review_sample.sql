-- uses: shipment_match
SELECT *, (row_number() OVER (shop ORDER BY sha256('review|' || shop_key || '|' || order_orderitemid)))::INTEGER
            AS sample_rank,
       count(*) OVER shop / least(count(*) OVER shop, 50) AS weight
FROM shipment_match WHERE order_orderitemid IS NOT NULL
WINDOW shop AS (PARTITION BY shop_key) QUALIFY sample_rank <= 50
