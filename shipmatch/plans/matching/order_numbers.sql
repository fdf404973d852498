SELECT orderid, regexp_full_match(piece, '[+-]?[0-9]+') AS is_integer,
       CASE WHEN is_integer THEN try_cast(piece AS BIGINT) END AS order_number
FROM (SELECT orderid, trim(split_part(orderid, '_', 1), ' ') AS piece
      FROM (SELECT orderid FROM order_lines UNION SELECT orderid FROM order_headers)
      WHERE orderid IS NOT NULL)
