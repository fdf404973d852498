-- uses: reference_numbers
SELECT parcels.*, order_number FROM parcels LEFT JOIN reference_numbers USING (parcel_reference1)
