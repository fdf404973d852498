-- uses: successful_lookups
SELECT shop_key, process_status_id, status AS outcome, asked_at AS resolved_at, error_message
FROM successful_lookups WHERE status IN ('SUCCESS', 'FAILURE')
QUALIFY row_number() OVER (PARTITION BY shop_key, process_status_id ORDER BY asked_at, lookup_id) = 1
