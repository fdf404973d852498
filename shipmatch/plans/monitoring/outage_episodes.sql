-- uses: calls
WITH timed AS (
  SELECT shop_key, date_trunc('minute', called_at) AS minute, coalesce(http_status >= 500, true) AS down FROM calls),
bad AS (
  SELECT minute, coalesce(minute > lag(minute) OVER (ORDER BY minute) + INTERVAL 10 MINUTE, true) AS starts
  FROM timed GROUP BY minute HAVING count_if(down) >= 3 AND 2 * count_if(down) >= count(*))
SELECT started_at, max(minute) + INTERVAL 1 MINUTE AS ended_at, count(DISTINCT minute) AS bad_minutes,
       count(*) AS call_count, count(*) FILTER (down) AS down_count, count(DISTINCT shop_key) FILTER (down) AS shops_hit
FROM (SELECT minute, max(if(starts, minute, NULL)) OVER (ORDER BY minute) AS started_at FROM bad)
JOIN timed USING (minute)
GROUP BY ALL
