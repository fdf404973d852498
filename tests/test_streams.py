"""Test streaming jobs with a restart per input batch, late rows, duplicate rows and batch replay."""

import pytest

from shipmatch.plans.inputs import Inputs
from shipmatch.streaming.jobs import STREAM_JOBS
from tests.support import (
    at,
    remove_last_checkpoint_commit,
    header,
    line,
    parcel,
    request,
    rows,
    count_shuffled_rows,
    status,
    write_table,
    write_tables,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes input rows, restarts the job (replaying its last batch) and returns its output."""
    batches = []

    def run(job, static_tables=None, **tables):
        if batches:
            remove_last_checkpoint_commit(tmp_path / "job")
        batches.append(tables)
        for name, records in tables.items():
            write_table(
                tmp_path / f"{name}.parquet" / f"{len(batches)}.parquet", name, records
            )
        inputs = Inputs(
            spark, write_tables(tmp_path / "standing", **static_tables or {})
        )
        return rows(STREAM_JOBS[job].catch_up(inputs, str(tmp_path), f"{tmp_path}/job"))

    return run


def test_deduplicates_parcels_across_batches(feed):
    first = [
        parcel("1", "100"),
        parcel("1", "100"),
        parcel("1", "100", None),
        parcel(None, "1"),
        parcel("2", "x"),
    ]
    assert feed("parcel_dedup", parcels=first) == [
        ("1", 100, "1234AB"),
        ("1", 100, None),
    ]
    second = [
        parcel("1", "1e2_x", None, landed=at(days=90)),
        parcel("3", "3", landed=at(days=-90)),
    ]
    assert feed("parcel_dedup", parcels=second) == [
        ("1", 100, "1234AB"),
        ("1", 100, None),
        ("3", 3, "1234AB"),
    ]


def test_joins_orders_and_parcels_regardless_of_arrival_order(feed):
    static_tables = {
        "order_lines": [line("1", "a"), line("1", "b"), line("2", "c", None)]
    }
    early = [
        parcel("p", "1"),
        *(parcel("q", "2", None, landed=at(days=-3, microseconds=-n)) for n in (0, 1)),
    ]
    first_matches = [("1", "a.csv", 1, 1, "p", at(hours=1))]
    assert (
        feed(
            "order_parcel_join",
            static_tables,
            order_headers=[header("1")],
            parcels=early,
        )
        == first_matches
    )
    late = [
        parcel("r", "1", file="b.csv", landed=at(days=14, microseconds=n))
        for n in (0, 1)
    ]
    assert feed(
        "order_parcel_join",
        static_tables,
        order_headers=[header("1"), header("2")],
        parcels=late,
    ) == [
        *first_matches,
        ("1", "b.csv", 1, 1, "r", at(days=14)),
        ("2", "a.csv", 2, 2, "q", at(days=-3)),
    ]


def test_overdue_alerts_fire_on_event_time_and_are_retracted_by_late_data(feed):
    def get_overdue_orders(headers, parcels):
        return [
            alert[1]
            for alert in feed("overdue_orders", order_headers=headers, parcels=parcels)
        ]

    orders = [header("1"), header("2"), header("3", at(hours=1))]
    assert get_overdue_orders(orders, [parcel("p", "2", landed=at(hours=49))]) == [1, 2]
    assert get_overdue_orders(
        [],
        [parcel("q", "1", landed=at(hours=48)), parcel("r", "x", landed=at(hours=50))],
    ) == [2, 3]


def test_joins_request_to_earliest_status_within_ten_minutes(feed):
    def run_join(requests, statuses):
        result = feed(
            "submit_status_join", submit_responses=requests, status_responses=statuses
        )
        return [(row[0], *row[4:]) for row in result]

    statuses = [
        status(1, "pa", "a"),
        status(2, "pb", "b", asked=at(minutes=10, microseconds=1)),
    ]
    statuses += [status(3, "pc", "c", asked=at(minutes=10))]
    unmatched = (2, None, None, None)
    assert run_join([request(1, "a", "pa"), request(2, "b", "pb")], statuses) == [
        (1, 1, "SUCCESS", 30_000),
        unmatched,
    ]
    assert run_join(
        [request(3, "c", "pc"), request(2, "b", "pb")],
        [status(4, "pa", "a", "PENDING", at())],
    ) == [
        (1, 4, "PENDING", 0),
        unmatched,
        (3, 3, "SUCCESS", 600_000),
    ]


def test_process_state_uses_earliest_terminal_status(feed):
    pending = status(1, "p", "a", "PENDING", at(hours=3))
    success = status(2, "p", "a", "SUCCESS", at(hours=2))
    assert feed("process_state", status_responses=[pending, success]) == [
        ("demo", "p", 2, at(hours=2), "SUCCESS", at(hours=2), None)
    ]
    late = [
        success,
        status(3, "p", "a", "FAILURE", at(days=-30)),
        status(4, "q", "b", "PENDING", at()),
    ]
    assert feed("process_state", status_responses=late) == [
        ("demo", "p", 3, at(days=-30), "FAILURE", at(days=-30), None),
        ("demo", "q", 1, at(), "PENDING", None, None),
    ]


def test_late_requests_still_count_in_their_windows(feed):
    rejected = [request(n, "a") for n in range(3)]
    feed("call_health", submit_responses=[*rejected, request(9, "z", "p", at(days=30))])
    late = [*rejected, request(4, "a", "p"), request(5, "a", "p", at(minutes=5))]
    windows = feed("call_health", submit_responses=late)
    assert [
        (start, count, failed, alert)
        for _, start, _, count, failed, _, _, alert in windows[:4]
    ] == [
        (at(minutes=-10), 4, 3, False),
        (at(minutes=-5), 5, 3, True),
        (at(), 5, 3, True),
        (at(minutes=5), 1, 0, False),
    ]


@pytest.mark.parametrize(
    ("job", "log", "entry", "count_at"),
    [
        ("process_state", "status_responses", status(1, "p", "a"), 2),
        ("call_health", "submit_responses", request(1, "a"), 3),
    ],
)
def test_deduplicates_log_entries_before_shuffle(
    spark, feed, job, log, entry, count_at
):
    result = []
    assert (
        count_shuffled_rows(
            spark, lambda: result.extend(feed(job, **{log: [entry] * 25_000}))
        )
        < 100
    )
    assert {row[count_at] for row in result} == {1}
