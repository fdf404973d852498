-- uses: numbered_parcels, numbered_lines
WITH days AS (
  SELECT landed_at::DATE AS landed_date, count(*) AS record_count, count(p.order_number) AS valid_count,
         count(l.order_number) AS tied_count
  FROM numbered_parcels p LEFT JOIN (SELECT DISTINCT order_number, shipmentdetails_zipcode FROM numbered_lines) l
    ON p.order_number = l.order_number AND recipient_zip IS NOT DISTINCT FROM shipmentdetails_zipcode
  GROUP BY ALL)
SELECT *, tied_count / record_count AS tied_share,
       sum(tied_count) OVER last_week / sum(record_count) OVER last_week AS tied_share_7d
FROM days WINDOW last_week AS (ORDER BY landed_date RANGE INTERVAL 6 DAY PRECEDING)
