-- uses: numbered_lines
WITH flights AS (
  SELECT DISTINCT request_id, shop_key, run_id, order_orderitemid, order_number,
         sent_at, sent_at + to_milliseconds(elapsed_ms) AS ended_at
  FROM submit_responses JOIN numbered_lines USING (order_orderitemid) WHERE elapsed_ms > 0)
SELECT a.request_id, shop_key, a.run_id, a.order_orderitemid,
       count(DISTINCT b.request_id) AS clash_count, min(b.request_id) AS first_clash_id
FROM flights a JOIN flights b USING (shop_key, order_number)
WHERE a.request_id <> b.request_id AND a.sent_at < b.ended_at AND b.sent_at < a.ended_at
GROUP BY ALL
