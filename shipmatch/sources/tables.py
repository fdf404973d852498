"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "shop_list": "winkels string",
    "shops": "shop_key string, settings string",
    "order_headers": "orderid string, active_order boolean, winkel string, datetimeorderplaced timestamp_ntz",
    "order_lines": """
        orderid string, order_orderitemid string, shipmentdetails_salutationcode string,
        shipmentdetails_firstname string, shipmentdetails_surname string, shipmentdetails_zipcode string,
        order_offerreference string, order_ean string""",
    "order_changes": """
        change_id bigint, orderid string, change_kind string, changed_at timestamp_ntz,
        active_order boolean, winkel string, datetimeorderplaced timestamp_ntz""",
    "parcels": """
        parcel_number string, parcel_reference1 string, recipient_zip string, recipient_name string,
        source_file string, source_row bigint, landed_at timestamp_ntz""",
    "export_files": "file_path string, landed_at timestamp_ntz, content string",
    "submit_responses": """
        request_id bigint, run_id bigint, shop_key string, order_orderitemid string,
        sent_at timestamp_ntz, elapsed_ms int, http_status int, body string""",
    "status_responses": """
        lookup_id bigint, run_id bigint, shop_key string, process_status_id string,
        asked_at timestamp_ntz, elapsed_ms int, http_status int, body string""",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, such as those in ``SCHEMAS``."""
    return [column.split()[0] for column in schema.split(",")]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    columns = (column.split() for column in schema.split(","))
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns)
        )
        .filter("false")
    )
