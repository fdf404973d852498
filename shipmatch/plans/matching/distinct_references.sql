-- uses: export_records
SELECT parcel_reference1 FROM parcels UNION SELECT parcel_reference1 FROM export_records
