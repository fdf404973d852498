"""Test the shipment matching rules with one minimal case per rule."""

import pytest

from shipmatch.errors import InvalidInputError
from shipmatch.operators.shops import ShopPatternMatcher
from shipmatch.plans.matching.orders import enabled_shops, open_items
from shipmatch.plans.matching.parcels import (
    shipment_match,
    unmatched_parcels,
    unshipped_items,
)
from shipmatch.plans.quality.orders import order_id_check
from tests.support import at, header, line, parcel, rows, write_tables


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        order_headers=[
            *map(header, ["1_A", "2", "3", "4", "5", "7", "8", "9", "100"]),
            header("6", placed=at(days=1)),
            header("10", active=False),
        ],
        order_lines=[
            line("1_A", "plain"),
            line("2", "restyled"),
            line("3", "no postcode", None),
            line("4", "first box"),
            line("4", "second box"),
            line("5", "reordered"),
            line("6", "reordered"),
            line("7", None),
            line("7", None),
            line("8", "no number"),
            line("9", "unpacked"),
            line("10", "closed"),
            line("100", "respelled"),
        ],
        parcels=[
            parcel("0051", "1_plain"),
            parcel("02", "2", "1234ab"),
            parcel("03", "3", None),
            parcel("41", "4_first box"),
            parcel("42", "4_second box"),
            parcel("05", "5"),
            parcel("06", "6"),
            parcel("07", "7"),
            parcel(None, "8"),
            parcel("10", "10"),
            parcel("11", "11"),
            parcel("12", "RETOUR_9"),
            parcel("13", "1e2_x"),
        ],
    )


def test_each_item_matches_first_parcel_of_its_latest_order(spark, cases):
    assert rows(
        shipment_match(spark, cases),
        "order_orderitemid",
        "order_number",
        "parcel_number",
    ) == [
        ("first box", 4, "41"),
        ("no number", 8, None),
        ("no postcode", 3, "03"),
        ("plain", 1, "0051"),
        ("reordered", 6, "06"),
        ("respelled", 100, "13"),
        ("second box", 4, "41"),
        (None, 7, "07"),
    ]


def test_unshipped_items_and_unmatched_parcels_have_reason_codes(
    spark, cases, tmp_path
):
    assert rows(unshipped_items(spark, cases), "order_orderitemid", "reason") == [
        ("no number", "no_parcel_number"),
        ("restyled", "postcode_differs"),
        ("unpacked", "no_parcel"),
        (None, "no_item_id"),
    ]
    unmatched_parcels(spark, cases, str(tmp_path))
    assert rows(
        spark.read.parquet(str(tmp_path)), "parcel_number", "recipient_name", "reason"
    ) == [
        ("02", "Ann Smit", "postcode_differs"),
        ("05", "Ann Smit", "superseded"),
        ("10", "Ann Smit", "order_not_open"),
        ("11", "Ann Smit", "unknown_order"),
        ("12", "Ann Smit", "invalid_reference"),
        ("42", "Ann Smit", "superseded"),
    ]


def test_invalid_settings_are_reported_without_leaking_credentials(
    spark, messy_dir, tmp_path
):
    enabled_shops(spark, messy_dir, str(tmp_path))
    reported = rows(spark.read.parquet(str(tmp_path)))
    assert reported == [
        ("missing", "missing_settings", 1),
        ("short", "malformed_settings", 1),
    ]
    with pytest.raises(InvalidInputError, match="short") as exc_info:
        enabled_shops(spark, messy_dir, strict=True)
    assert "secret" not in str(exc_info.value)


def test_invalid_open_order_id_is_quarantined_or_raises_in_strict_mode(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, order_headers=[header("ABC_1")], order_lines=[line("ABC_1", "i1")]
    )
    for report_fn in (open_items, order_id_check):
        with pytest.raises(InvalidInputError, match="ABC_1"):
            report_fn(spark, data_dir, strict=True)
    assert open_items(spark, data_dir, f"{tmp_path}/quarantine").isEmpty()
    assert rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "shop_key", "orderid"
    ) == [("demo", "ABC_1")]


def test_strict_mode_ignores_invalid_ids_of_closed_orders_and_other_shops(
    spark, tmp_path
):
    headers = [
        header("ABC_1", active=False),
        header("ABC_2", winkel="Other"),
        header("3"),
    ]
    data_dir = write_tables(
        tmp_path,
        order_headers=headers,
        order_lines=[line(orderid, "i") for orderid, *_ in headers],
    )
    assert rows(open_items(spark, data_dir, strict=True), "order_number") == [(3,)]


@pytest.mark.parametrize("most_inlined", [200, 2])
def test_shop_patterns_match_identically_whether_inlined_or_joined(spark, most_inlined):
    patterns = [
        ("any", "%é"),
        ("dot", "a.c"),
        ("one", "A_C"),
        ("escaped", "a\\_c"),
        ("slash", "a\\"),
        ("sigma", "οσ%"),
    ]
    shops_df = spark.createDataFrame(patterns, "shop_key string, shop_pattern string")
    expected = {
        "A.C": ["dot", "one"],
        "a_c": ["escaped", "one"],
        "a\nc": ["one"],
        "aİc": ["one"],
        "a\\": ["slash"],
        "CAFÉ": ["any"],
        "ΟΣ": ["sigma"],
        "cafe": [],
        "abc ": [],
        None: [],
    }
    storefronts_df = spark.createDataFrame(
        [(name,) for name in expected], "winkel string"
    )
    assert (
        dict(
            ShopPatternMatcher(shops_df, most_inlined)
            .with_shop_keys(storefronts_df)
            .collect()
        )
        == expected
    )
