-- uses: processes, process_outcomes
SELECT shop_key, process_status_id, order_orderitemid, path, count(DISTINCT lookup_id) AS lookups,
       max(asked_at) AS last_asked_at,
       CASE WHEN lookups = 0 THEN 'never_asked' WHEN count(answer) = 0 THEN 'lookup_failed' ELSE 'pending' END AS reason
FROM processes ANTI JOIN process_outcomes USING (shop_key, process_status_id)
LEFT JOIN status_responses USING (shop_key, process_status_id)
LEFT JOIN (SELECT lookup_id, answer FROM successful_lookups) USING (lookup_id)
GROUP BY 1, 2, 3, 4
