SELECT 'order_headers' AS table_name, 'orderid' AS column_name, orderid AS value FROM order_headers
UNION ALL SELECT 'order_headers', 'winkel', winkel FROM order_headers
UNION ALL SELECT 'order_lines', 'orderid', orderid FROM order_lines
UNION ALL SELECT 'order_lines', 'order_orderitemid', order_orderitemid FROM order_lines
UNION ALL SELECT 'order_lines', 'shipmentdetails_zipcode', shipmentdetails_zipcode FROM order_lines
UNION ALL SELECT 'parcels', 'parcel_number', parcel_number FROM parcels
UNION ALL SELECT 'parcels', 'parcel_reference1', parcel_reference1 FROM parcels
UNION ALL SELECT 'parcels', 'recipient_zip', recipient_zip FROM parcels
