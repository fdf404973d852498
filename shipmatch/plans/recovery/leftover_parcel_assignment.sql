-- uses: possible_leftover_pairs
-- Each step takes the first pair that is left and drops the pairs that share an end with it.
WITH RECURSIVE free AS (
  SELECT *, 0 AS step FROM possible_leftover_pairs
  UNION ALL
  (SELECT parcel_number, order_number, gap_seconds, step + 1 FROM free
   WINDOW in_turn AS (ORDER BY gap_seconds, parcel_number, order_number)
   QUALIFY parcel_number <> first_value(parcel_number) OVER in_turn
       AND order_number <> first_value(order_number) OVER in_turn))
SELECT parcel_number, order_number, gap_seconds FROM free
QUALIFY row_number() OVER (PARTITION BY step ORDER BY gap_seconds, parcel_number, order_number) = 1
