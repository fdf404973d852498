-- uses: winning_pairs
SELECT shop_key, week_start, len(leads) AS item_count, list_avg(leads) AS mean_seconds,
       leads[(50 * item_count + 99) // 100] AS p50_seconds, leads[(90 * item_count + 99) // 100] AS p90_seconds,
       leads[(99 * item_count + 99) // 100] AS p99_seconds,
       len(list_filter(leads, lambda seconds: seconds <= 86_400)) / item_count AS within_24h_share
FROM (SELECT shop_key, date_trunc('week', datetimeorderplaced)::DATE AS week_start,
             list_sort(list((epoch_us(landed_at) - epoch_us(datetimeorderplaced)) // 1_000_000)) AS leads
      FROM winning_pairs JOIN parcels USING (source_file, source_row)
      WHERE order_orderitemid IS NOT NULL AND landed_at >= datetimeorderplaced GROUP BY ALL)
