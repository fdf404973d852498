"""Streaming jobs over exported parcels and their orders."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, struct, when

from shipmatch.functions.times import DAY, HOUR, from_micros, to_micros, whole
from shipmatch.operators.joins import anti_join, build_key_filter, union_by_name
from shipmatch.operators.matching import (
    MATCH_KEY,
    RECORD_KEY,
    filter_valid_references,
    with_match_key,
)
from shipmatch.operators.orders import (
    PLACED_AT,
    get_active_orders,
    filter_numbered_orders,
)
from shipmatch.operators.shops import ShopPatternMatcher
from shipmatch.scratch import materialize
from shipmatch.sources.store import KeyedTable, RunTable
from shipmatch.streaming.batches import catch_up
from shipmatch.workers import run_concurrently

MAX_ARRIVAL_BEFORE_ORDER = 3 * DAY
MAX_ARRIVAL_AFTER_ORDER = 14 * DAY
OVERDUE_THRESHOLD = 48 * HOUR


class DistinctParcels:
    """Deduplicates parcels on tracking number, order number and postcode, however late they are re-exported."""

    SCHEMA = "parcel_number string, order_number bigint, recipient_zip string"

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = RunTable(spark, f"{path}/parcels", self.SCHEMA)

    def run(self, parcels: DataFrame) -> None:
        # Unlike dropDuplicates, an aggregate combines duplicates before the shuffle. Batch timestamps are stable on replay.
        batch_time = current_timestamp()
        valid_parcels = (
            filter_valid_references(with_match_key(parcels))
            .dropna(subset="parcel_number")
            .withColumn("seen", batch_time)
        )
        distinct_parcels = valid_parcels.groupBy(*self.table.columns).agg(
            (F.min("seen") == F.max("seen")).alias("is_new")
        )
        catch_up(
            distinct_parcels.filter("is_new"), self.path, self.table.write, "update"
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("run_id")


class OrderParcelPairs:
    """Joins active orders to parcels that land from 3 days before to 14 days after the order is placed.

    Either side may arrive first. Both are buffered in tables rather than in the state store, so a skewed match key
    can be split across many tasks and each batch reads only the time range it can join with.
    """

    ORDERS = "orderid string, order_number bigint, postcode string, opens bigint, closes bigint"
    PARCELS = """
        source_file string, source_row bigint, order_number bigint, postcode string, parcel_number string,
        landed bigint"""
    PAIRS = """
        orderid string, source_file string, source_row bigint, order_number bigint, parcel_number string,
        landed_at timestamp_ntz"""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.orders = RunTable(spark, f"{path}/orders", self.ORDERS)
        self.parcels = RunTable(spark, f"{path}/parcels", self.PARCELS)
        self.pairs = RunTable(spark, f"{path}/pairs", self.PAIRS)

    def run(self, headers: DataFrame, parcels: DataFrame, lines: DataFrame) -> None:
        """Join the ``headers`` and ``parcels`` streams, looking up order postcodes in the static ``lines`` table."""
        orders = filter_numbered_orders(
            headers.filter("active_order").dropna(subset=PLACED_AT)
        )
        orders = orders.select(
            "orderid", "order_number", to_micros(PLACED_AT).alias("placed")
        )
        parcels = filter_valid_references(with_match_key(parcels)).withColumn(
            "landed", to_micros("landed_at")
        )
        postcodes = lines.select(
            "orderid", col("shipmentdetails_zipcode").alias("postcode")
        )
        events = union_by_name(orders, parcels.select(*self.parcels.columns))
        catch_up(events, self.path, partial(self._store, postcodes))

    def read(self) -> DataFrame:
        return self.pairs.read().drop("run_id")

    def _store(self, postcodes: DataFrame, batch: DataFrame, batch_id: int) -> None:
        """Write the batch and its new pairs. Each order is stored as the time interval in which its parcels may land."""
        interval_start = col("placed") - MAX_ARRIVAL_BEFORE_ORDER
        interval_end = col("placed") + MAX_ARRIVAL_AFTER_ORDER
        # Buckets are one interval long, so an order's intervals within a bucket overlap and can be merged.
        time_bucket = whole(
            col("placed"), MAX_ARRIVAL_BEFORE_ORDER + MAX_ARRIVAL_AFTER_ORDER
        )
        intervals = batch.dropna(subset="placed").groupBy(
            "orderid", "order_number", time_bucket
        )
        intervals = materialize(
            intervals.agg(
                F.min(interval_start).alias("opens"),
                F.max(interval_end).alias("closes"),
            )
        )
        postcodes = build_key_filter(intervals, ["orderid"])(postcodes).distinct()
        (min_time, max_time), *_ = run_concurrently(
            self.spark,
            batch.agg(
                F.min(coalesce(interval_start, "landed")),
                F.max(coalesce(interval_end, "landed")),
            ).first,
            lambda: self.orders.write(intervals.join(postcodes, "orderid"), batch_id),
            lambda: self.parcels.write(batch.dropna(subset="landed"), batch_id),
        )
        if min_time is not None:
            self.pairs.write(
                self._new_pairs(batch_id, lit(min_time), lit(max_time)), batch_id
            )

    def _new_pairs(
        self, batch_id: int, min_time: Column, max_time: Column
    ) -> DataFrame:
        join_key = struct(*MATCH_KEY).alias("key")
        is_new = col("run_id") == batch_id
        filter_to_batch_keys = build_key_filter(
            union_by_name(self.orders.read([batch_id]), self.parcels.read([batch_id])),
            ["order_number"],
        )
        orders = filter_to_batch_keys(
            self.orders.read().filter(
                (col("closes") >= min_time) & (col("opens") <= max_time)
            )
        )
        parcels = filter_to_batch_keys(
            self.parcels.read().filter(col("landed").between(min_time, max_time))
        )

        def interval_join(orders: DataFrame, parcels: DataFrame) -> DataFrame:
            joined = parcels.select("*", join_key).join(
                orders.select(join_key, "orderid", "opens", "closes"), "key"
            )
            in_interval = joined.filter(
                col("landed").between(col("opens"), col("closes"))
            )
            return in_interval.withColumn(
                "landed_at", from_micros(col("landed"))
            ).select(*self.pairs.columns)

        pairs = interval_join(orders.filter(is_new), parcels).union(
            interval_join(orders.filter(~is_new), parcels.filter(is_new))
        )
        existing_pairs = self.pairs.read_other_runs(batch_id)
        existing_pairs = existing_pairs.filter(
            col("landed_at").between(from_micros(min_time), from_micros(max_time))
        )
        return anti_join(
            pairs.distinct(),
            filter_to_batch_keys(existing_pairs),
            ["orderid", *RECORD_KEY],
        )


class OverdueOrders:
    """Raises alerts for active orders that have no exported parcel 48 hours after they were placed.

    The event-time clock is the latest parcel landing time seen so far. An alert is retracted if late-arriving data
    shows that a parcel landed before the deadline.
    """

    # Parcel rows have a null shop key. Those with an invalid reference also lack an order number but still advance the clock.
    SIGHTINGS = "order_number bigint, shop_key string, first bigint, last bigint"
    ALERTS = "shop_key string, order_number bigint, placed_at timestamp_ntz, due_at timestamp_ntz, overdue boolean"

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.sightings = RunTable(spark, f"{path}/sightings", self.SIGHTINGS)
        self.clock = RunTable(spark, f"{path}/clock", "before bigint, now bigint")
        self.alerts = KeyedTable(
            spark, f"{path}/alerts", self.ALERTS, ["shop_key", "order_number"]
        )

    def run(
        self, headers: DataFrame, parcels: DataFrame, shop_matcher: ShopPatternMatcher
    ) -> None:
        orders = filter_numbered_orders(
            get_active_orders(headers.dropna(subset=PLACED_AT), shop_matcher)
        )
        orders = orders.select(
            "order_number", "shop_key", to_micros(PLACED_AT).alias("moment")
        )
        parcel_events = with_match_key(parcels).select(
            "order_number", to_micros("landed_at").alias("moment")
        )
        catch_up(union_by_name(orders, parcel_events), self.path, self._store)

    def read(self) -> DataFrame:
        return self.alerts.read().filter("overdue").drop("overdue")

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Re-evaluate the orders referenced by the batch and those that become due as it advances the clock."""
        order_key = ["order_number", "shop_key"]
        time_ranges = batch.groupBy(*order_key).agg(
            F.min("moment").alias("first"), F.max("moment").alias("last")
        )
        # Sort by time so that min/max statistics can prune row groups with no newly due orders.
        self.sightings.write(time_ranges.sortWithinPartitions("first"), batch_id)

        new_events = self.sightings.read([batch_id])
        is_parcel = col("shop_key").isNull()
        previous_clock = self.clock.read(
            [run_id for run_id in self.clock.run_ids() if run_id < batch_id][-1:]
        )
        event_times = union_by_name(
            previous_clock.select("now"), new_events.filter(is_parcel).select("last")
        )
        updated_clock = event_times.agg(
            F.max("now").alias("before"), F.max(coalesce("now", "last")).alias("now")
        )
        self.clock.write(updated_clock, batch_id)
        previous_time, current_time = self.clock.read_run(batch_id).first()

        all_events = self.sightings.read()
        deadline = col("first") + OVERDUE_THRESHOLD
        newly_due = all_events.filter(
            ~is_parcel
            & (col("first") < lit(current_time).cast("long") - OVERDUE_THRESHOLD)
        )
        newly_due = (
            newly_due
            if previous_time is None
            else newly_due.filter(col("first") >= previous_time - OVERDUE_THRESHOLD)
        )
        affected_events = build_key_filter(
            new_events.union(newly_due), ["order_number"]
        )(all_events)

        first_parcel_time = F.min(when(is_parcel, col("first"))).over(
            Window.partitionBy("order_number")
        )
        first_events = affected_events.groupBy(*order_key).agg(
            F.min("first").alias("first")
        )
        flagged = first_events.withColumn(
            "overdue", coalesce(first_parcel_time > deadline, lit(True))
        )
        timestamp_columns = {
            "placed_at": from_micros(col("first")),
            "due_at": from_micros(deadline),
        }
        self.alerts.upsert(
            flagged.filter(~is_parcel & (deadline < lit(current_time))).withColumns(
                timestamp_columns
            ),
            batch_id,
        )
