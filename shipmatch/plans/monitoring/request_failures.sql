-- uses: calls, parsed_requests, successful_lookups
SELECT call_kind, call_id, c.shop_key, subject, called_at, c.http_status,
       CASE WHEN c.http_status IS NULL THEN 'no_response' WHEN c.http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN is_object THEN 'missing_id' ELSE 'bad_json' END AS reason
FROM calls c
LEFT JOIN parsed_requests ON request_id = if(call_kind = 'submit', call_id, NULL)
LEFT JOIN successful_lookups ON lookup_id = if(call_kind = 'status', call_id, NULL)
WHERE accepted IS NOT TRUE AND lookup_id IS NULL
