"""Tests for model accuracy on held-out data, data leakage and edge cases."""

from datetime import datetime

import pytest

from shipmatch.definitions import definition
from shipmatch.models.dispatch_delay import dispatch_delay_model
from shipmatch.models.failure_risk import DEFAULT_CUTOFF, confirmation_failure_risk
from shipmatch.models.linker import parcel_order_linker
from shipmatch.models.volume_forecast import forecast_week, shop_volume_forecast
from tests.messy import generate_messy_tables
from tests.support import (
    at,
    header,
    line,
    parcel,
    rows,
    run_sql,
    count_shuffled_rows,
    write_tables,
)


def test_linker_is_accurate_on_held_out_orders(spark, sample_dir):
    ground_truth = run_sql(sample_dir, definition("numbered_parcels")).to_pandas()
    predictions = (
        parcel_order_linker(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .merge(ground_truth, validate="one_to_one")
    )
    assert (
        predictions.subset == "unlabelled"
    ).sum() == ground_truth.order_number.isna().sum()
    held_out = predictions[predictions.subset == "test"]
    is_correct = held_out.predicted_order_number == held_out.order_number
    assert len(held_out) > 500 and is_correct.mean() > 0.85
    assert held_out.score[is_correct].mean() > held_out.score[~is_correct].mean()


def test_held_out_references_do_not_leak_into_linker(spark, messy_dir, tmp_path):
    predictions = rows(parcel_order_linker(spark, messy_dir))
    assert all(
        score is None if number is None else 0 <= score <= 1
        for *_, number, score in predictions
    )
    held_out = {
        (file, row) for file, row, subset, *_ in predictions if subset == "test"
    }
    tables = generate_messy_tables(seed=1)
    tables["parcels"] = [
        (row[0], "0", *row[2:]) if row[4:6] in held_out else row
        for row in tables["parcels"]
    ]
    assert (
        held_out
        and rows(parcel_order_linker(spark, write_tables(tmp_path, **tables)))
        == predictions
    )


def test_linker_candidates_include_earlier_same_day_order_and_old_order(
    spark, tmp_path
):
    placed_at = {"1": at(hours=-11), "2": at(hours=9), "3": at(days=-40)}
    training = [(str(number), f"{number}XX") for number in range(101, 200, 10)]
    headers = [
        header(order + suffix, at(hours=hours))
        for order, _ in training
        for suffix, hours in (("", -11), ("1", 9))
    ]
    data_dir = write_tables(
        tmp_path,
        order_headers=[header(*order) for order in placed_at.items()] + headers,
        order_lines=[
            line("1", "a"),
            line("2", "b"),
            line("3", "c", "9999ZZ", "Bo", "Vos"),
        ]
        + [
            line(order + suffix, "i", postcode, "X", postcode)
            for order, postcode in training
            for suffix in ("", "1")
        ],
        parcels=[
            parcel("01", None, landed=at()),
            parcel("03", None, "9999ZZ", "Bo Vos"),
        ]
        + [
            parcel("0", order, postcode, f"X {postcode}", landed=at())
            for order, postcode in training
        ],
    )
    assert rows(
        parcel_order_linker(spark, data_dir), "source_row", "predicted_order_number"
    ) == [(1, 1), (2, 3)]


def test_linker_shuffles_each_blocking_key_once_per_order_or_parcel(spark, tmp_path):
    orders = [str(number) for number in range(1, 501)]
    actual = []
    data_dir = write_tables(
        tmp_path,
        order_headers=list(map(header, orders)),
        order_lines=[line(order, order, order, "Ann", f"S{order}") for order in orders],
        parcels=[parcel(order, order, order, f"Ann S{order}") for order in orders],
    )
    columns = "source_row", "predicted_order_number"
    assert (
        count_shuffled_rows(
            spark,
            lambda: actual.extend(rows(parcel_order_linker(spark, data_dir), *columns)),
        )
        < 40 * 500
    )
    assert actual == [(number, number) for number in range(5, 501, 5)]


def test_linker_output_is_unchanged_when_blocking_keys_are_split_across_tasks(
    spark, messy_dir, monkeypatch
):
    expected = rows(parcel_order_linker(spark, messy_dir))
    monkeypatch.setattr("shipmatch.models.linker.MOST_ROWS_PER_CLUE", 5)
    assert rows(parcel_order_linker(spark, messy_dir)) == expected


def test_failure_risk_has_high_auc_and_is_calibrated(spark, sample_dir):
    scored = (
        confirmation_failure_risk(spark, sample_dir)
        .dropna(subset="failed")
        .toArrow()
        .to_pandas()
    )
    failure_scores = scored.risk[scored.failed].to_numpy()
    success_scores = scored.risk[~scored.failed].to_numpy()
    assert (failure_scores[:, None] > success_scores).mean() > 0.8
    assert scored.risk.mean() == pytest.approx(scored.failed.mean(), abs=0.03)


def test_outcomes_after_cutoff_do_not_leak_into_failure_risk(
    spark, messy_dir, tmp_path
):
    risks = rows(confirmation_failure_risk(spark, messy_dir), "request_id", "risk")
    accepted_sql = f"SELECT 1 FROM ({definition('parsed_requests')}) WHERE accepted AND sent_at >= '{DEFAULT_CUTOFF}'"
    assert len(risks) == run_sql(messy_dir, accepted_sql).num_rows and all(
        0 < risk < 1 for _, risk in risks
    )
    tables = generate_messy_tables(seed=1)
    tables["status_responses"] = [
        response
        for response in tables["status_responses"]
        if response[4] < DEFAULT_CUTOFF
    ]
    assert (
        rows(
            confirmation_failure_risk(spark, write_tables(tmp_path, **tables)),
            "request_id",
            "risk",
        )
        == risks
    )


def test_delay_model_beats_constant_baseline(spark, sample_dir):
    predictions = dispatch_delay_model(spark, sample_dir).toArrow().to_pandas()
    assert (
        predictions.order_number.is_unique and (predictions.predicted_hours >= 0).all()
    )
    held_out = predictions[predictions.subset == "test"]
    baseline_mae = (held_out.actual_hours - held_out.actual_hours.median()).abs().mean()
    assert (
        held_out.actual_hours - held_out.predicted_hours
    ).abs().mean() < 0.85 * baseline_mae


def test_delay_model_predicts_without_parcel_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_headers=[header("1", winkel=None), header("01_A"), header("2", None)],
    )
    assert rows(dispatch_delay_model(spark, data_dir)) == [
        (1, "waiting", None, pytest.approx(24))
    ]


def test_volume_forecast_error_is_under_ten_percent(spark, data_root):
    forecast = (
        shop_volume_forecast(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    )
    assert (
        forecast.actual_orders - forecast.forecast_orders
    ).abs().sum() < 0.1 * forecast.actual_orders.sum()


def test_future_orders_do_not_leak_into_forecast(spark, messy_dir, tmp_path):
    tables = generate_messy_tables(seed=1)
    tables["order_headers"] = [
        row
        for row in tables["order_headers"]
        if row[3] and row[3] < datetime(2026, 2, 23)
    ]
    full, truncated = (
        rows(shop_volume_forecast(spark, path))
        for path in (messy_dir, write_tables(tmp_path, **tables))
    )
    assert len(full) == 5 * 7 and [row[3] for row in full] == [
        row[3] for row in truncated
    ]
    assert {row[2:] for row in full if row[0] == "idle"} == {(0, 0.0)}


def test_forecast_week_fits_seasonality_and_trend_on_full_history(spark):
    def daily_volume(day):
        return (10 + day % 7) * (100 + day)

    def run_forecast(daily_totals):
        return forecast_week(
            spark.createDataFrame(
                list(daily_totals.items()), "day int, actual_orders bigint"
            )
        )

    expected = pytest.approx([daily_volume(day) for day in range(7)], rel=0.01)
    assert run_forecast({day: daily_volume(day) for day in range(-28, 0)}) == expected
    assert run_forecast({}) == [0.0] * 7
    assert run_forecast({-2: 6}) == pytest.approx([3.0] * 7, rel=0.01)
    assert min(run_forecast({-14: 1000})) == 0
    flat_history = dict.fromkeys(range(-140, 0), 50)
    assert (
        run_forecast(flat_history)
        == pytest.approx([50] * 7)
        != run_forecast(flat_history | {-98: 500})
    )
