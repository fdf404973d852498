-- uses: numbered_parcels
WITH RECURSIVE links AS (
  SELECT DISTINCT order_number, parcel_number FROM numbered_parcels
  WHERE order_number > 0 AND parcel_number IS NOT NULL),
reach AS (
  SELECT order_number, order_number AS other FROM links
  UNION
  SELECT reach.order_number, b.order_number
  FROM reach JOIN links a ON a.order_number = other JOIN links b USING (parcel_number)),
clusters AS (SELECT order_number, min(other) AS cluster_id FROM reach GROUP BY ALL)
SELECT order_number, cluster_id, order_count, parcel_count
FROM clusters JOIN (
  SELECT cluster_id, count(DISTINCT order_number) AS order_count, count(DISTINCT parcel_number) AS parcel_count
  FROM clusters JOIN links USING (order_number) GROUP BY ALL) USING (cluster_id)
