"""Tests for boundary conditions in the log reports and for pivoting JSON response keys into columns."""

import json

from shipmatch.plans.monitoring.statuses import status_fields, status_records
from shipmatch.plans.monitoring.traffic import (
    outage_episodes,
    request_rate_peaks,
    run_summary,
)
from tests.support import NOON, at, request, rows, write_tables


def test_outage_minutes_up_to_ten_minutes_apart_form_one_episode(spark, tmp_path):
    minutes = [715, 725, 736] * 3 + [730] * 2
    failures = [
        (n, 1, f"shop {n % 2}", "p", at(minutes=minute), 1, None, None)
        for n, minute in enumerate(minutes)
    ]
    assert rows(
        outage_episodes(spark, write_tables(tmp_path, status_responses=failures))
    ) == [
        (at(minutes=715), at(minutes=726), 2, 6, 6, 2),
        (at(minutes=736), at(minutes=737), 1, 3, 3, 2),
    ]


def test_request_rate_window_spans_midnight_and_excludes_lower_bound(spark, tmp_path):
    log = [
        request(n, "a", sent=at(hours=12, seconds=second))
        for n, second in enumerate([-50, -49.999, 10, 10])
    ]
    peaks_df = request_rate_peaks(spark, write_tables(tmp_path, submit_responses=log))
    assert rows(peaks_df, "peak_load", "peak_at") == [(2, log[1][4]), (3, log[2][4])]


def test_run_summary_returns_total_row_for_empty_logs(spark, tmp_path):
    assert rows(run_summary(spark, write_tables(tmp_path))) == [
        ("total", None, None, *[0] * 7, None, None)
    ]


def test_every_response_key_becomes_a_column(spark, tmp_path):
    bodies = [
        '{"a.b":1,"z":{"k": [true]}}',
        '{"Z":"x","shop_key":null}',
        "{}",
        '{"cut":',
    ]
    log = [(n, 1, "demo", "p", NOON, 1, 200, body) for n, body in enumerate(bodies)]
    records_df = status_records(spark, write_tables(tmp_path, status_responses=log * 2))
    assert records_df.columns == [
        "lookup_id",
        "shop_key",
        "Z",
        "a.b",
        "shop_key_",
        "z_",
    ]
    assert rows(records_df) == [
        (0, "demo", None, "1", None, '{"k":[true]}'),
        (1, "demo", "x", None, None, None),
        (2, "demo", None, None, None, None),
    ]


def test_wide_response_keeps_all_columns_and_suffixes_less_frequent_key_on_collision(
    spark, tmp_path
):
    wide_body = {f"a{n:04}": str(n) for n in range(1500)} | {"Status": "x"}
    log = [
        (n, 1, "demo", "p", NOON, 1, 200, json.dumps(body))
        for n, body in enumerate([wide_body, *[{"status": "y"}] * 2])
    ]
    first, second, _ = (
        status_records(spark, write_tables(tmp_path, status_responses=log))
        .sort("lookup_id")
        .collect()
    )
    assert (
        first.asDict()
        == {
            "lookup_id": 0,
            "shop_key": "demo",
            "status": None,
            "Status_": wide_body.pop("Status"),
        }
        | wide_body
    )
    assert second.status == "y"


def test_json_numbers_are_preserved_verbatim(spark, tmp_path):
    literals = [
        "12345678901234567890.5",
        '{"n":[0.1234567890123456789,"1.0",2]}',
        "1e400",
        "-0",
        "1.50",
        "-7",
        "2E+1",
    ]
    members = " , ".join(f'"{key}#": {value}' for key, value in enumerate(literals))
    bodies = [
        f'{{{members} , "text": "a\\"1.50,"}}',
        "{1.5: 2}",
        '{"a": 01.5}',
        '{"a": 1.}',
        '{"a": 1.5 2.5}',
    ]
    log = [(n, 1, "demo", "p", NOON, 1, 200, body) for n, body in enumerate(bodies)]
    fields = rows(
        status_fields(spark, write_tables(tmp_path, status_responses=log)),
        "field_name",
        "field_value",
    )
    assert [value for _, value in fields] == [*literals, 'a"1.50,']
