"""Test that approximate reports stay within their documented error bounds of the exact results."""

from collections import defaultdict

import pytest

from shipmatch.definitions import definition
from shipmatch.plans.monitoring.traffic import approx_call_latency
from shipmatch.plans.quality.keys import HEAVY_HITTER_COLUMNS, heavy_match_keys
from shipmatch.plans.recovery.parcels import open_order_screen
from shipmatch.plans.reporting.throughput import approx_parcel_counts
from tests.support import at, parcel, rows, run_sql, write_tables


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, definition_name, query):
    table = run_sql(data_dir, f"WITH exact AS ({definition(definition_name)}) {query}")
    return list(zip(*(column.to_pylist() for column in table.columns)))


def test_approx_parcel_counts_are_within_tolerance(spark, data_dir):
    counts_sql = "count(*), count(DISTINCT parcel_number), count(DISTINCT order_number) FROM exact"
    periods = {
        "day": "landed_at",
        "week": "date_trunc('week', landed_at)",
        "total": "NULL",
    }
    selects = (
        f"SELECT '{grain}', {start}::DATE, {counts_sql} GROUP BY ALL"
        for grain, start in periods.items()
    )
    query = " UNION ALL ".join(selects)
    expected = sorted(exact(data_dir, "numbered_parcels", query))
    for approx_row, exact_row in zip(
        rows(approx_parcel_counts(spark, data_dir)), expected, strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_daily_summaries_persist_after_exports_are_removed(spark, tmp_path):
    def compute_counts(dir_name, *parcels):
        result_df = approx_parcel_counts(
            spark,
            write_tables(tmp_path / dir_name, parcels=parcels),
            f"{tmp_path}/summaries",
        )
        return [row[2:] for row in rows(result_df)]

    assert compute_counts("monday", parcel(None, "sample")) == [(1, 0, 0)] * 3
    assert compute_counts("tuesday", parcel("", "1", landed=at(days=1))) == [
        (1, 0, 0),
        (1, 1, 1),
        (2, 1, 1),
        (2, 1, 1),
    ]


def test_approx_call_latency_is_within_rank_error(spark, data_dir):
    query = "SELECT shop_key, call_kind, list(elapsed_ms) FROM exact WHERE elapsed_ms >= 0 GROUP BY ALL ORDER BY ALL"
    estimates = rows(approx_call_latency(spark, data_dir))
    for approx_row, (*group_key, durations) in zip(
        estimates, exact(data_dir, "calls", query), strict=True
    ):
        assert approx_row[:4] == (*group_key, len(durations), max(durations))
        for quantile, value in zip((0.5, 0.95, 0.99), approx_row[4:]):
            assert value in durations
            assert (
                sum(duration <= value for duration in durations) / len(durations)
                >= quantile - 0.005
            )
            assert (
                sum(duration < value for duration in durations) / len(durations)
                <= quantile + 0.005
            )


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    key_columns = [
        column for columns in HEAVY_HITTER_COLUMNS.values() for column in columns
    ]
    query = f"""
        SELECT column_name, value, count(*), (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT
        FROM exact WHERE value IS NOT NULL AND column_name IN {key_columns} GROUP BY 1, 2"""
    reported = {
        (column, value): counts
        for column, value, *counts in rows(heavy_match_keys(spark, data_dir))
    }
    assert reported
    for column, value, count, total in exact(data_dir, "key_column_values", query):
        if (column, value) in reported:
            assert count >= 0.0025 * total
            assert reported.pop((column, value)) == [
                pytest.approx(count, abs=0.0025 * total),
                total,
            ]
        else:
            assert count < 0.005 * total
    assert not reported


def test_open_order_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    open_keys = set(
        exact(
            data_dir,
            "open_items",
            "SELECT order_number, shipmentdetails_zipcode FROM exact",
        )
    )
    query = "SELECT source_file, source_row, order_number, parcel_number, recipient_zip FROM exact"
    parcels_by_key = defaultdict(set)
    for record in exact(data_dir, "parcel_references", query):
        parcels_by_key[record[2], record[4]].add(record)
    candidates = rows(open_order_screen(spark, data_dir))
    candidate_keys = {(record[2], record[4]) for record in candidates}
    assert candidates == sorted(
        record for key in candidate_keys for record in parcels_by_key[key]
    )
    assert candidate_keys >= open_keys & parcels_by_key.keys()
    assert len(candidate_keys - open_keys) <= max(
        5, 0.02 * len(parcels_by_key.keys() - open_keys)
    )
