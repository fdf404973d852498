"""Tests for scalability properties that small outputs cannot show: plan shape, skew handling and shuffle volume."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shipmatch.definitions import definition
from shipmatch.operators.joins import lookup
from shipmatch.operators.sequences import (
    SLICE_COLUMN,
    as_of_join_via_links,
    assign_range_slices,
)
from shipmatch.plans.confirmation.outbox import MATCHES_SCHEMA, Outbox
from shipmatch.plans.inputs import Inputs
from shipmatch.plans.matching.parcels import shipment_match
from shipmatch.plans.monitoring.confirmations import (
    MAX_ANCHOR_ITEMS,
    same_order_overlaps,
)
from shipmatch.plans.recovery.recipients import (
    combined_shipment_suspects,
    leftover_parcel_assignment,
    recipient_name_match,
)
from shipmatch.plans.registers.ledger import ItemLedger
from shipmatch.scratch import new_scratch_path
from shipmatch.session import overridden
from tests.support import (
    assert_equals_sql,
    at,
    get_executed_plan,
    header,
    line,
    parcel,
    request,
    rows,
    count_shuffled_rows,
    status,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def one_hot_key(spark):
    return spark.range(30_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )


def test_shipment_match_prunes_columns_pushes_down_filters_and_reduces_before_shuffle(
    spark, sample_dir
):
    with overridden(
        spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_executed_plan(shipment_match(spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Arrow|SinglePartition", plan
    )
    assert not re.search("surname|order_ean|recipient_name|landed_at", plan)
    assert "EqualTo(active_order,true)" in plan
    assert len(re.findall("WindowGroupLimit.*Partial", plan)) == 2


def test_lookup_against_aggregate_uses_skew_join_for_hot_key(spark, one_hot_key):
    skew_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spark, NO_BROADCAST_CONF | skew_conf):
        assert "skew=true" in get_executed_plan(
            lookup(one_hot_key, one_hot_key.groupBy("key").count(), ["key"])
        )


def test_hot_key_is_split_across_range_slices(spark, one_hot_key):
    with overridden(spark, {"spark.sql.shuffle.partitions": "20"}):
        max_slice_rows = (
            assign_range_slices(one_hot_key, ["key"], ["id"])
            .groupBy(SLICE_COLUMN)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_slice_rows < 30_000 / 10


def test_small_incremental_batch_does_not_shuffle_history(spark, tmp_path):
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    ledger = ItemLedger(spark, f"{tmp_path}/ledger")

    def load_batch(run_id, ids):
        logs = {
            "submit_responses": [request(n, f"i{n}", f"p{n}") for n in ids],
            "status_responses": [status(n, f"p{n}", f"i{n}") for n in ids],
        }
        ledger.load(
            *map(
                Inputs(spark, write_tables(tmp_path / str(run_id), **logs)).table, logs
            )
        )
        matches = [("demo", f"i{n}", n, "01", None, "a.csv", n) for n in ids]
        outbox.queue(spark.createDataFrame(matches, MATCHES_SCHEMA), run_id)

    with overridden(spark, NO_BROADCAST_CONF):
        assert count_shuffled_rows(spark, lambda: load_batch(1, range(5000))) > 5000
        assert (
            count_shuffled_rows(spark, lambda: load_batch(2, range(4995, 5005))) < 300
        )
    assert outbox.requests.read().count() == ledger.read().count() == 5005


def test_as_of_join_via_links_is_correct_whichever_side_is_replicated(spark):
    rng = random.Random(1)
    probes = [(n, min(rng.randrange(12), 6), rng.randrange(40)) for n in range(150)]
    events = [(min(rng.randrange(14), 8), rng.randrange(5, 40), n) for n in range(150)]
    links = [(rng.randrange(1, 8), rng.randrange(10)) for _ in range(30)]
    schemas = (
        "n int, name int, moment int",
        "name int, owner int",
        "owner int, moment int, tag int",
    )
    actual_df = as_of_join_via_links(
        *map(spark.createDataFrame, (probes, links, events), schemas),
        ["name"],
        ["owner"],
    )

    def get_latest_event(name, probe_ts):
        return max(
            (
                (ts, tag)
                for owner, ts, tag in events
                if ts <= probe_ts and (name, owner) in links
            ),
            default=None,
        )

    assert rows(actual_df.groupBy("n").agg(F.max("event"))) == [
        (n, get_latest_event(*probe)) for n, *probe in probes
    ]


@pytest.mark.parametrize(
    "job, parcels, expected",
    [
        (
            recipient_name_match,
            [parcel(f"0{n}", None, str(n)) for n in range(1000)],
            [("a.csv", n + 1, f"0{n}", 1, 0) for n in range(1000)],
        ),
        (
            combined_shipment_suspects,
            [parcel("01", "1", "0")],
            [("demo", n + 2, 1, 60, "01") for n in range(1000)],
        ),
        (
            leftover_parcel_assignment,
            [parcel("01", None, "7")],
            [("01", 1, 3600 - 999)],
        ),
    ],
)
def test_order_with_many_timestamps_and_recipients_avoids_join_explosion(
    spark, tmp_path, job, parcels, expected
):
    headers = [
        row
        for n in range(1000)
        for row in (header("1", at(seconds=n)), header(str(n + 2), at(minutes=-1)))
    ]
    lines = [
        line(order, f"{order}-{n}", str(n))
        for n in range(1000)
        for order in ("1", str(n + 2))
    ]
    data_dir = write_tables(
        tmp_path, order_headers=headers, order_lines=lines, parcels=parcels
    )
    actual = []
    assert (
        count_shuffled_rows(spark, lambda: actual.extend(rows(job(spark, data_dir))))
        < 100_000
    )
    assert actual == expected


def test_hot_items_shared_by_many_orders_avoid_join_explosion(spark, tmp_path):
    lines = [line(str(n), item) for n in range(1000) for item in (*"abc", f"i{n}")]
    log = [
        request(n, item, sent=at(seconds=n)) for n, (_, item, *_) in enumerate(lines)
    ]
    data_dir = write_tables(
        tmp_path,
        order_lines=lines,
        submit_responses=[*log, request(-1, "c", sent=at(seconds=1))],
    )
    actual = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: actual.extend(
                rows(same_order_overlaps(spark, data_dir), "request_id")
            ),
        )
        < 100_000
    )
    assert actual == [(-1,), (1,)]


def test_same_order_overlaps_matches_sql_for_any_number_of_anchor_items(
    spark, tmp_path
):
    rng = random.Random(1)
    shared_items = [f"c{n}" for n in range(2 * MAX_ANCHOR_ITEMS)]
    order_items = (
        [
            *rng.sample(shared_items, n % len(shared_items)),
            f"pair{n // 2}",
            f"own{n}",
            f"more{n}",
        ]
        for n in range(40)
    )
    lines = [
        line(str(order), item)
        for order, items in enumerate(order_items)
        for item in items
    ]
    log = [
        request(n, rng.choice(lines)[1], sent=at(milliseconds=rng.randrange(2000)))
        for n in range(500)
    ]
    data_dir = write_tables(tmp_path, order_lines=lines, submit_responses=log)
    assert (
        assert_equals_sql(
            same_order_overlaps(spark, data_dir),
            data_dir,
            definition("same_order_overlaps"),
        )
        > 0
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_fake_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert new_scratch_path(make_fake_session("hdfs:///shared/"), "outbox").startswith(
        "hdfs:///shared/outbox-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session(None), "outbox")
