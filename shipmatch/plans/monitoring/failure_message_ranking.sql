-- uses: successful_lookups
WITH failures AS (
  SELECT shop_key,
         trim(regexp_replace(regexp_replace(error_message, '[0-9]+', '#', 'g'), '[[:space:]]+', ' ', 'g'), ' ') AS text
  FROM successful_lookups WHERE status = 'FAILURE'
  QUALIFY row_number() OVER (PARTITION BY shop_key, process_status_id ORDER BY asked_at, lookup_id) = 1)
SELECT *, process_count / sum(process_count) OVER (PARTITION BY shop_key) AS share,
       (row_number() OVER (PARTITION BY shop_key ORDER BY process_count DESC, template))::INTEGER AS message_rank
FROM (SELECT shop_key, coalesce(nullif(text, ''), '(none)') AS template, count(*) AS process_count
      FROM failures GROUP BY ALL)
QUALIFY message_rank <= 5
