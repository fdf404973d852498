"""Jobs that group by high-cardinality keys scale their task count with input size, regardless of session config."""

from shipmatch.plans.monitoring.traffic import run_summary
from shipmatch.plans.quality.keys import match_key_profile
from shipmatch.plans.quality.orders import order_integrity
from shipmatch.session import overridden
from tests.support import (
    header,
    line,
    request,
    rows,
    collect_task_metrics,
    write_tables,
)

NUM_KEYS = 210_000


def run_and_assert_bounded_tasks(spark, job, data, *columns):
    """Run the job, assert that every task reads fewer than NUM_KEYS shuffle records, and return the output rows."""
    result = []
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        tasks = collect_task_metrics(
            spark, lambda: result.extend(rows(job(spark, data), *columns))
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < NUM_KEYS
    )
    return result


def test_order_integrity_partitions_high_cardinality_items(spark, tmp_path):
    lines = [*(line("1", f"i{n}") for n in range(NUM_KEYS)), line("2", "i0")]
    data = write_tables(tmp_path, order_headers=[header("1")], order_lines=lines)
    expected = [
        ("1", "shared_item", 1, NUM_KEYS),
        ("2", "no_header", 0, 1),
        ("2", "shared_item", 0, 1),
    ]
    assert run_and_assert_bounded_tasks(spark, order_integrity, data) == expected


def test_match_key_profile_partitions_high_cardinality_values(spark, tmp_path):
    data = write_tables(
        tmp_path, order_lines=[line("1", f"i{n}") for n in range(NUM_KEYS)]
    )
    result = run_and_assert_bounded_tasks(
        spark, match_key_profile, data, "column_name", "distinct_count", "top_value"
    )
    assert len(result) == 8 and ("order_orderitemid", NUM_KEYS, "i0") in result


def test_run_summary_partitions_high_cardinality_requests(spark, tmp_path):
    data = write_tables(
        tmp_path, submit_responses=[request(n, f"i{n}") for n in range(NUM_KEYS)]
    )
    result = run_and_assert_bounded_tasks(
        spark, run_summary, data, "grain", "requests", "distinct_items"
    )
    assert result == [(grain, NUM_KEYS, NUM_KEYS) for grain in ("run", "shop", "total")]
