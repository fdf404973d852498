"""A job's input tables, and the derived tables that most jobs share."""

from collections.abc import Callable
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shipmatch.operators.calls import parse_lookups, parsed_requests
from shipmatch.operators.joins import build_key_filter
from shipmatch.operators.matching import ITEM_ID, match, with_match_key
from shipmatch.operators.orders import (
    FIRST_NAME,
    PLACED_AT,
    SURNAME,
    get_active_orders,
    deduplicate_orders,
    join_order_lines,
    filter_numbered_orders,
)
from shipmatch.operators.shops import ShopPatternMatcher, enabled, find_invalid_settings
from shipmatch.scratch import stored_copy
from shipmatch.sources.tables import read_table
from shipmatch.workers import run_concurrently

# Time-dependent jobs take the run time as an argument. A fixed default keeps their results reproducible.
DEFAULT_RUN_TIME = datetime(2026, 3, 2, 6)
ORDER_TABLES = ("order_headers", "order_lines")


class Inputs:
    """Lazily reads tables from ``data_dir``, unless they are overridden by keyword argument.

    Overrides let a job mix sources, e.g. orders from the database and settings from Parquet.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **tables: DataFrame):
        self.spark = spark
        self._data_dir = data_dir
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self._data_dir, name)
        return self._tables[name]

    def with_steady_orders(self) -> "Inputs":
        """Return inputs whose order tables yield the same rows on every read.

        File sources are already stable and benefit from column pruning. Database sources are snapshotted once.
        """
        is_file_backed = all(self.table(name).inputFiles() for name in ORDER_TABLES)
        return self if is_file_backed else self._with_copied_orders(lambda df: df)

    def for_orders(self, keys_df: DataFrame) -> "Inputs":
        """Return inputs with a snapshot of only the headers and lines whose ``order_number`` is in ``keys_df``."""
        key_filter = build_key_filter(keys_df, ["order_number"])
        return self._with_copied_orders(
            lambda df: key_filter(filter_numbered_orders(df)).drop("order_number")
        )

    def _with_copied_orders(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> "Inputs":
        snapshots = run_concurrently(
            self.spark,
            *(
                partial(stored_copy, transform(self.table(name)), name)
                for name in ORDER_TABLES
            )
        )
        return Inputs(
            self.spark,
            self._data_dir,
            **(self._tables | dict(zip(ORDER_TABLES, snapshots)))
        )

    @cached_property
    def shops(self) -> DataFrame:
        """The enabled shops."""
        return enabled(self.table("shop_list"), self.table("shops"))

    @cached_property
    def shop_faults(self) -> DataFrame:
        return find_invalid_settings(self.table("shop_list"), self.table("shops"))

    @cached_property
    def patterns(self) -> ShopPatternMatcher:
        return ShopPatternMatcher(self.shops)

    @cached_property
    def orders(self) -> DataFrame:
        """The active order headers per enabled shop, including duplicates."""
        return get_active_orders(self.table("order_headers"), self.patterns)

    @cached_property
    def lines(self) -> DataFrame:
        """All order lines, with the shipping zip code aliased as ``postcode`` for matching."""
        return self.table("order_lines").withColumn(
            "postcode", col("shipmentdetails_zipcode")
        )

    @cached_property
    def items(self) -> DataFrame:
        """The open items to match: one row per shop and order line, with the latest header timestamp."""
        return join_order_lines(
            deduplicate_orders(self.orders),
            self.lines.select("orderid", ITEM_ID, "postcode"),
        )

    @cached_property
    def order_times(self) -> DataFrame:
        """The distinct non-null header timestamps per shop and open order, for orders with an order number."""
        return filter_numbered_orders(
            self.orders.select("shop_key", "orderid", PLACED_AT).dropna().distinct()
        )

    @cached_property
    def recipients(self) -> DataFrame:
        """The distinct non-null postcodes per order id with their recipient names, whether or not the order is open."""
        names = self.lines.select("orderid", "postcode", FIRST_NAME, SURNAME)
        return names.dropna(subset=["orderid", "postcode"]).distinct()

    @cached_property
    def parcels(self) -> DataFrame:
        """All parcel records, with their match key."""
        return with_match_key(self.table("parcels"))

    @cached_property
    def matches(self) -> DataFrame:
        return match(self.items, self.parcels)

    @cached_property
    def requests(self) -> DataFrame:
        return parsed_requests(self.table("submit_responses"))

    @cached_property
    def lookups(self) -> DataFrame:
        return parse_lookups(self.table("status_responses"))
