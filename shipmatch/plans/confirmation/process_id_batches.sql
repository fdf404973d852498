-- uses: parsed_requests
SELECT run_id, shop_key, (place - 1) // 100 AS batch_no, count(*)::INTEGER AS id_count,
       string_agg(process_status_id, ',' ORDER BY place) AS process_ids, min(sent_at) AS first_sent_at
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, shop_key ORDER BY sent_at, request_id) AS place
      FROM parsed_requests WHERE accepted)
GROUP BY ALL
