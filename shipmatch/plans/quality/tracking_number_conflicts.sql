-- uses: parcel_references
SELECT parcel_number, count(DISTINCT order_number) AS order_count, count(DISTINCT recipient_zip) AS postcode_count,
       count(*) AS record_count, min(order_number) AS min_order_number, max(order_number) AS max_order_number,
       if(postcode_count > 1, 'postcodes_differ', 'packed_together') AS conflict
FROM parcel_references WHERE parcel_number IS NOT NULL
GROUP BY parcel_number HAVING order_count > 1 OR postcode_count > 1
