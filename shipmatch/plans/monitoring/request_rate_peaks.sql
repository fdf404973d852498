-- uses: calls
SELECT shop_key, call_kind, called_at::DATE AS call_date, count(*) AS call_count,
       count(*) FILTER (http_status = 429) AS throttled_count, max(load) AS peak_load,
       first(called_at ORDER BY load DESC, called_at) AS peak_at
FROM (SELECT *, count(*) OVER (PARTITION BY shop_key, call_kind ORDER BY epoch_us(called_at)
                               RANGE BETWEEN 59_999_999 PRECEDING AND CURRENT ROW) AS load
      FROM calls)
GROUP BY ALL
