-- uses: open_items, numbered_parcels
SELECT parcel_number, i.order_number,
       min(epoch_us(landed_at) - epoch_us(datetimeorderplaced)) // 1_000_000 AS gap_seconds
FROM (FROM numbered_parcels WHERE parcel_number IS NOT NULL
      QUALIFY count(CASE WHEN order_number IS NOT NULL OR parcel_reference1 ILIKE '%retour%' THEN 1 END)
                OVER (PARTITION BY parcel_number) = 0)
JOIN (FROM open_items ANTI JOIN numbered_parcels USING (order_number)) i ON shipmentdetails_zipcode = recipient_zip
WHERE shipmentdetails_surname <> '' AND contains(lower(recipient_name), lower(shipmentdetails_surname))
  AND landed_at BETWEEN datetimeorderplaced AND datetimeorderplaced + INTERVAL 14 DAY
GROUP BY ALL
