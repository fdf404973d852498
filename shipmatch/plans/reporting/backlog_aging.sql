-- uses: unshipped_items
SELECT *, item_count / sum(item_count) OVER (PARTITION BY shop_key) AS shop_share
FROM (SELECT shop_key, reason,
             CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'future' WHEN age < 2 THEN '0-1'
                  WHEN age < 7 THEN '2-6' WHEN age < 28 THEN '7-27' ELSE '28+' END AS age_band,
             count(*) AS item_count, count(DISTINCT order_number) AS order_count,
             min(datetimeorderplaced) AS oldest_placed_at
      FROM (SELECT *, (epoch_us(TIMESTAMP '2026-03-02 06:00:00') - epoch_us(datetimeorderplaced)) / 86_400e6 AS age
            FROM unshipped_items)
      GROUP BY ALL)
