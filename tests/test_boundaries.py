"""Test tie-breaking rules and inclusive bounds of the reports using hand-written rows."""

from datetime import date

from shipmatch.plans.confirmation.batching import send_sequence
from shipmatch.plans.confirmation.lookups import pending_status_repoll
from shipmatch.plans.confirmation.outbox import outbox_corrections
from shipmatch.plans.monitoring.confirmations import (
    FEW_ORDERS_THRESHOLD,
    closed_order_confirmations,
    same_order_overlaps,
)
from shipmatch.plans.recovery.recipients import (
    combined_shipment_suspects,
    leftover_parcel_assignment,
    recipient_name_match,
)
from shipmatch.plans.reporting.throughput import dispatch_lead_times
from tests.support import (
    NOON,
    at,
    header,
    line,
    parcel,
    request,
    rows,
    status,
    write_tables,
)


def change(
    change_id, orderid, changed_at=NOON, kind="upsert", active=False, placed=NOON
):
    return (change_id, orderid, kind, changed_at, active, "Demo", placed)


def test_send_sequence_has_gaps_in_batch_pos_but_not_in_order_turn(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_headers=[
            header("2"),
            header("10"),
            header("3", at(hours=1)),
            header("4", None),
        ],
        order_lines=[
            line("2", "b"),
            line("2", "a"),
            line("10", "z"),
            line("3", "unnumbered"),
            line("4", "undated"),
        ],
        parcels=[
            parcel("02", "2"),
            parcel("10", "10"),
            parcel(None, "3"),
            parcel("04", "4"),
        ],
    )
    assert rows(
        send_sequence(spark, data_dir),
        "send_no",
        "order_orderitemid",
        "batch_pos",
        "order_turn",
    ) == [
        (1, "z", 1, 1),
        (2, "a", 2, 1),
        (3, "b", 3, 2),
        (4, "undated", 4, 1),
    ]


def test_outbox_corrections_use_latest_change_by_time_then_id(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_headers=[
            header("1"),
            header("2", active=False),
            header("3", at(hours=1)),
            header("4"),
            header("5"),
        ],
        order_lines=[
            line("1", "gone"),
            line("2", "back"),
            line("3", "moved"),
            line("4", "moved"),
            line("5", "same"),
        ],
        parcels=[parcel(f"0{n}", str(n)) for n in range(1, 6)],
        order_changes=[
            change(1, "1", active=True),
            change(2, "1", kind="delete"),
            change(3, "2", at(seconds=1), active=True),
            change(4, "2"),
            change(5, "3", active=True, placed=at(hours=-1)),
            change(6, "5", active=True, placed=None),
        ],
    )
    assert rows(outbox_corrections(spark, data_dir).drop("shop_key")) == [
        ("back", "add", None, None, 2, "02"),
        ("gone", "withdraw", 1, "01", None, None),
        ("moved", "change", 3, "03", 4, "04"),
    ]


def test_polling_stops_only_on_exact_terminal_status_from_same_shop(spark, tmp_path):
    log = [
        request(n, "i", process_id)
        for n, process_id in enumerate(["done", "lower", "elsewhere", "down"])
    ]
    lookups = [status(1, "done", "i"), status(2, "done", "i", "PENDING", at(hours=1))]
    lookups += [
        *[status(3, "lower", "i", "success", at(hours=2))] * 2,
        status(4, "elsewhere", "i", shop="other"),
    ]
    lookups += [
        (5, 1, "demo", "down", NOON, 1, 300, '{"status":"SUCCESS"}'),
        (6, 2, "demo", "lower", NOON, 1, 200, ""),
    ]
    repoll_df = pending_status_repoll(
        spark, write_tables(tmp_path, submit_responses=log, status_responses=lookups)
    )
    assert rows(
        repoll_df, "process_status_id", "lookups", "last_asked_at", "reason"
    ) == [
        ("down", 1, NOON, "lookup_failed"),
        ("elsewhere", 0, None, "never_asked"),
        ("lower", 2, at(hours=2), "pending"),
    ]


def test_request_intervals_are_half_open_and_overlaps_count_once(spark, tmp_path):
    lines = [line(order, item) for order in ("1", "1_B", "2") for item in "abc"] + [
        line("3", "d")
    ]
    log = [
        request(1, "a"),
        request(2, "b", sent=at(microseconds=99_999)),
        request(3, "a", sent=at(milliseconds=100)),
    ]
    log += [
        request(4, "c", sent=at(milliseconds=150)),
        request(5, "a", elapsed=0),
        request(6, "a", shop="other"),
    ]
    data_dir = write_tables(
        tmp_path, order_lines=lines, submit_responses=[*log, log[0], request(7, "d")]
    )
    overlaps = rows(
        same_order_overlaps(spark, data_dir),
        "request_id",
        "clash_count",
        "first_clash_id",
    )
    assert overlaps == [(1, 1, 2), (2, 3, 1), (3, 2, 2), (4, 2, 2)]


def test_as_of_change_is_consistent_for_single_order_and_many_order_items(
    spark, tmp_path
):
    orders = [str(number) for number in range(FEW_ORDERS_THRESHOLD + 1)]
    history = [
        (at(), "upsert", True),
        (at(), "upsert", None),
        (at(hours=1), "upsert", True),
        (at(hours=2), "delete"),
    ]
    changes = [
        change(10 * int(order) + n, order, *event)
        for order in orders
        for n, event in enumerate(history)
    ]
    send_times = [
        at(microseconds=-1),
        at(),
        at(hours=1, microseconds=-1),
        at(hours=1),
        at(days=9),
    ]
    log = [
        request(n, "one" if n < 5 else "many", "p", sent_at)
        for n, sent_at in enumerate(send_times * 2)
    ]
    data_dir = write_tables(
        tmp_path,
        order_lines=[line("0", "one"), *(line(order, "many") for order in orders)] * 2,
        order_changes=changes * 2,
        submit_responses=[*log, *log, request(99, "one")],
    )
    states = [(1, 1, "closed"), (2, 1, "closed"), (4, 3, "deleted")]
    expected = [(n, "0", offset, state) for n, offset, state in states]
    expected += [
        (5 + n, order, 10 * int(order) + offset, state)
        for n, offset, state in states
        for order in orders
    ]
    result_df = closed_order_confirmations(spark, data_dir)
    assert (
        rows(result_df, "request_id", "orderid", "change_id", "order_state") == expected
    )


def test_hot_key_in_both_orders_and_requests_does_not_fan_out(spark, tmp_path):
    count = 10_000
    data_dir = write_tables(
        tmp_path,
        order_lines=[
            line(str(n), item) for n in range(count) for item in ("hot", f"i{n}")
        ],
        order_changes=[
            change(n, str(n), at(seconds=count - (n == 0))) for n in range(count)
        ],
        submit_responses=[request(n, "hot", "p", at(seconds=n)) for n in range(count)]
        + [request(-1, "i7")],
    )
    assert rows(
        same_order_overlaps(spark, data_dir), "request_id", "first_clash_id"
    ) == [(-1, 0), (0, -1)]
    assert rows(
        closed_order_confirmations(spark, data_dir), "request_id", "orderid"
    ) == [(count - 1, "0")]


def test_combined_shipments_match_within_one_day_and_break_ties_by_lowest_order_number(
    spark, tmp_path
):
    placed = {"1": at(), "3": at(days=-1), "2": at(days=1)}
    placed |= {"4": at(days=2, microseconds=1), "5": at(days=1, seconds=1.9)}
    data_dir = write_tables(
        tmp_path,
        order_headers=[header(*order) for order in placed.items()] + [header("6")],
        order_lines=[line(order, f"i{order}") for order in placed]
        + [line("6", "i6", surname="smit")],
        parcels=[parcel("02", "2"), parcel("03", "3")],
    )
    assert rows(combined_shipment_suspects(spark, data_dir).drop("shop_key")) == [
        (1, 2, 86_400, "02"),
        (5, 2, 1, "02"),
    ]


def test_name_match_ranks_by_distance_then_latest_order_then_lowest_order_number(
    spark, tmp_path
):
    orders = [
        ("1", at(days=-14), "Smit"),
        ("3", at(), "Smid"),
        ("2", at(), "Smid"),
        ("4", at(hours=-1), "Smid"),
    ]
    orders.append(("5", at(microseconds=2), "Smit"))
    recipients = [
        (" ANN  smit", at()),
        ("Ann Smit", at(microseconds=1)),
        ("Ann Smidxy", at()),
        ("Ann Smidxyz", at()),
    ]
    data_dir = write_tables(
        tmp_path,
        order_headers=[header(order, placed) for order, placed, _ in orders],
        order_lines=[line(order, "i", surname=surname) for order, _, surname in orders],
        parcels=[
            parcel("0", "x", name=name, landed=landed) for name, landed in recipients
        ],
    )
    matches = rows(
        recipient_name_match(spark, data_dir),
        "source_row",
        "order_number",
        "name_distance",
    )
    assert matches == [(1, 1, 0), (2, 2, 1), (3, 2, 2)]


def test_leftover_assignment_ties_on_whole_seconds_with_inclusive_two_week_limit(
    spark, tmp_path
):
    placed = {
        "2": at(),
        "1": at(seconds=-0.4),
        "3": at(days=-14),
        "4": at(days=-14, microseconds=-1),
    }
    landed = {"b": at(), "a": at(seconds=0.5), "c": at(), "d": at()}
    data_dir = write_tables(
        tmp_path,
        order_headers=[header(*order) for order in placed.items()],
        order_lines=[line(order, "i") for order in placed],
        parcels=[
            parcel(number, None, landed=landed_at)
            for number, landed_at in landed.items()
        ],
    )
    assert rows(leftover_parcel_assignment(spark, data_dir)) == [
        ("a", 1, 0),
        ("b", 2, 0),
        ("c", 3, 14 * 86_400),
    ]


def test_lead_times_round_down_and_use_discrete_percentiles(spark, tmp_path):
    lead_times = [-0.5, 0, 10, 86_400.9, 86_401]
    data_dir = write_tables(
        tmp_path,
        order_headers=[header(str(n)) for n in range(len(lead_times))],
        order_lines=[line(str(n), f"i{n}") for n in range(len(lead_times))],
        parcels=[
            parcel("0", str(n), landed=at(seconds=lead_time))
            for n, lead_time in enumerate(lead_times)
        ],
    )
    monday = date(2026, 2, 2)
    assert rows(dispatch_lead_times(spark, data_dir)) == [
        ("demo", monday, 4, 43_202.75, 10, 86_401, 86_401, 0.75)
    ]
