WITH headers AS (
  SELECT orderid, count(*) AS n, count(DISTINCT (active_order, winkel, datetimeorderplaced)) AS versions
  FROM order_headers GROUP BY ALL),
lines AS (
  SELECT orderid, count(*) AS n, count(DISTINCT [shipmentdetails_zipcode]) AS postcodes,
         bool_or(order_orderitemid IS NOT NULL AND listed_under > 1) AS shares
  FROM (SELECT *, count(DISTINCT orderid) OVER (PARTITION BY order_orderitemid) AS listed_under FROM order_lines)
  GROUP BY ALL),
issues AS (
  SELECT coalesce(h.orderid, l.orderid) AS orderid,
         unnest(if(coalesce(h.orderid, l.orderid) IS NULL, ['null_id'], [
           if(l.n IS NULL, 'no_lines', NULL), if(h.n IS NULL, 'no_header', NULL),
           if(h.n > 1 AND versions = 1, 'repeated_header', NULL), if(versions > 1, 'conflicting_header', NULL),
           if(postcodes > 1, 'several_postcodes', NULL), if(shares, 'shared_item', NULL)])) AS issue,
         coalesce(h.n, 0) AS header_rows, coalesce(l.n, 0) AS line_rows
  FROM headers h FULL JOIN lines l ON h.orderid IS NOT DISTINCT FROM l.orderid)
SELECT * FROM issues WHERE issue IS NOT NULL
