-- uses: shipment_match
SELECT shop_key, order_orderitemid, order_number, m.parcel_number AS matched_parcel_number,
       first(c.parcel_number ORDER BY source_file, source_row) AS named_parcel_number,
       count(DISTINCT c.parcel_number) AS named_parcel_count
FROM shipment_match m
JOIN match_candidates c USING (shop_key, order_orderitemid, order_number)
JOIN parcels USING (source_file, source_row)
WHERE c.parcel_number IS NOT NULL AND list_contains(string_split(parcel_reference1, '_')[2:], order_orderitemid)
GROUP BY shop_key, order_orderitemid, order_number, m.parcel_number
HAVING bool_and(c.parcel_number IS DISTINCT FROM m.parcel_number)
