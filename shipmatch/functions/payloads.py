"""Build outbound request bodies, request paths and report file names."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    replace,
    struct,
    to_json,
    url_encode,
    when,
)

# Marketplace API endpoints and carrier code.
SHIPMENT_METHOD = "PUT"
SHIPMENT_PATH = "/retailer/orders/shipment"
STATUS_METHOD = "GET"
STATUS_PATH = "/shared/process-status/"
CARRIER_CODE = "DPD-NL"

REPORT_PREFIX = "tt_"


def build_shipment_body(
    item_id: Column, parcel_number: Column, carrier_code: str = CARRIER_CODE
) -> Column:
    """Build the JSON request body that confirms one order item with its tracking number."""
    request = struct(
        array(struct(item_id.alias("orderItemId"))).alias("orderItems"),
        lit(None).cast("string").alias("shipmentReference"),
        struct(
            lit(carrier_code).alias("transporterCode"),
            parcel_number.alias("trackAndTrace"),
        ).alias("transport"),
    )
    return to_json(request, {"ignoreNullFields": "false"})


def build_status_path(process_id: Column | str) -> Column:
    """Build the status endpoint path for a process. Null if the id is null."""
    return concat(lit(STATUS_PATH), process_id)


def encode_path_segment(text: Column) -> Column:
    """Percent-encode text as one URL path segment. Null for ``.`` and ``..``, which cannot be safely escaped."""
    return when(~text.isin(".", ".."), replace(url_encode(text), lit("+"), lit("%20")))


def format_run_timestamp(run_time: datetime) -> str:
    """Format the run time for file names, such as ``Mon Mar  2 06-00-00 2026``, regardless of locale."""
    return run_time.ctime().replace(":", "-")


def report_name(
    shop_name: Column, run_time: datetime, prefix: str = REPORT_PREFIX
) -> Column:
    """Build the file name of a shop's audit report."""
    return concat(lit(prefix), shop_name, lit(f"_{format_run_timestamp(run_time)}.csv"))
