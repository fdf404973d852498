-- uses: parsed_requests
SELECT order_orderitemid, count(*) AS request_count, count(DISTINCT shop_key) AS shop_count,
       count(DISTINCT run_id) AS run_count, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       CASE WHEN shop_count > 1 THEN 'several_shops' WHEN run_count > 1 THEN 'several_runs' ELSE 'same_run' END AS cause
FROM parsed_requests WHERE accepted AND order_orderitemid IS NOT NULL
GROUP BY order_orderitemid HAVING request_count > 1
