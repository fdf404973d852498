"""Test column expressions against Python's standard parsers. The malformed inputs are synthetic."""

import json
import random
import re
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, concat_ws, lit, transform

from shipmatch.functions import bodies, keys, payloads, text, times

VALUE_COLUMN = "value"


def evaluate_expressions(spark, values, *expressions, kind="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"place int, {VALUE_COLUMN} {kind}"
    )
    results = [row[1:] for row in sorted(df.select("place", *expressions).collect())]
    return [result[0] for result in results] if len(expressions) == 1 else results


def test_order_number_accepts_only_plain_integers(spark):
    cases = {
        "0100_A": (100, None),
        " -7 _B": (-7, None),
        "9223372036854775807": (2**63 - 1, None),
        "9223372036854775808_A": (None, "overflow"),
        "100.0": (None, "not_integer"),
        "100\n": (None, "not_integer"),
        "\t100": (None, "not_integer"),
        "１００": (None, "not_integer"),
        "_100": (None, "not_integer"),
        None: (None, None),
    }
    assert evaluate_expressions(
        spark, cases, keys.order_number(VALUE_COLUMN), keys.order_id_error(VALUE_COLUMN)
    ) == list(cases.values())


def test_parse_reference_number_matches_exact_decimal_arithmetic(spark):
    def parse_with_decimal(reference):
        prefix = reference.split("_")[0].strip(" ")
        if not re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", prefix
        ):
            return None
        value = Decimal(prefix)
        return (
            int(value)
            if -(2**63) <= value < 2**63 and value == value.to_integral_value()
            else None
        )

    rng = random.Random(1)
    references = [
        "".join(rng.choices("00011259..eE+- _d", k=rng.randrange(9)))
        for _ in range(5000)
    ]
    references += [
        "9007199254740993.0",
        "-9.223372036854775808e18",
        "9.223372036854775808e18",
        "1" + "0" * 50 + "e-50",
    ]
    references += [
        "1e-999999999",
        "0e999999999999",
        "1e999999999999",
        "1." + "0" * 60 + "1",
        "inf",
        "NaN",
        "0x10",
    ]
    assert evaluate_expressions(
        spark, references, keys.parse_reference_number(VALUE_COLUMN)
    ) == [parse_with_decimal(reference) for reference in references]


def test_item_tokens_preserves_empty_tokens(spark):
    assert evaluate_expressions(
        spark, ["100", "100_", "100_ a__b"], keys.item_tokens(VALUE_COLUMN)
    ) == [[], [""], [" a", "", "b"]]


def generate_malformed_bodies():
    valid_bodies = [
        '{"id":"7","s":"a\\"b\\u00e9","n":{"k":[1,true,null],"id":2}}',
        '{ "id" : 12 , "id" : "a b" }',
        '{"id":"true","s":[{}]}',
        '{"id":true,"s":null}',
        '{"s":"","id":[1]}',
    ]
    rng = random.Random(2)
    mutated_bodies = []
    for _ in range(4000):
        body = rng.choice(valid_bodies)
        offset = rng.randrange(len(body) + 1)
        inserted = rng.choice(["", *"{}[],:\"'\\ \n\tx1"])
        num_removed = rng.choice([0, 1, 1, 99])
        mutated_bodies.append(body[:offset] + inserted + body[offset + num_removed :])
    edge_cases = [
        "",
        " ",
        "null",
        "1",
        "{},{}",
        "{}]",
        '{},{"_seal":"1"}]}',
        '{"id":NaN}',
        '{"id":1.5}',
        '{"id":""}',
    ]
    edge_cases += ["{'id':1}", '{"id":[1\\]}']
    return valid_bodies + mutated_bodies + edge_cases


def parse_strict_json_object(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_body_parsers_match_strict_json_parsing(spark):
    def as_text(value):
        is_null_or_string = value is None or isinstance(value, str)
        return (
            value
            if is_null_or_string
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    body_col = col(VALUE_COLUMN)
    raw_bodies = generate_malformed_bodies()
    parsers = (
        bodies.parse_json_entries(body_col),
        bodies.parse_json_fields(body_col, "id"),
        bodies.extract_identifier(body_col, "id"),
    )
    for raw_body, (entries, fields, identifier) in zip(
        raw_bodies, evaluate_expressions(spark, raw_bodies, *parsers)
    ):
        expected = parse_strict_json_object(raw_body)
        if expected is None:
            assert (entries, fields, identifier) == (None, None, None), raw_body
            continue
        value = expected.get("id")
        assert sorted(map(tuple, entries)) == sorted(
            (k, as_text(v)) for k, v in expected.items()
        ), raw_body
        assert fields.id == as_text(value), raw_body
        assert identifier.text == (
            str(value) if type(value) in (int, str) and value != "" else None
        ), raw_body


def test_json_type_distinguishes_quoted_from_unquoted_values(spark):
    entries = bodies.parse_json_entries(bodies.add_string_markers(col(VALUE_COLUMN)))
    types = transform(
        entries,
        lambda entry: concat_ws(
            " ", bodies.strip_string_marker(entry.key), bodies.json_type(entry.value)
        ),
    )
    body = (
        '{"a":"1","b":-1.5,"c":"true","d":false,"e":null,"f":["\\""],"g":{},"h":"{}"}'
    )
    assert evaluate_expressions(spark, [body], types) == [
        [
            "a string",
            "b number",
            "c string",
            "d boolean",
            "e null",
            "f array",
            "g object",
            "h string",
        ]
    ]


def test_shipment_body_preserves_null_field_and_uses_minimal_escaping(spark):
    assert evaluate_expressions(
        spark, ['é/"😀'], payloads.build_shipment_body(col(VALUE_COLUMN), lit("0051"))
    ) == [
        '{"orderItems":[{"orderItemId":"é/\\"😀"}],"shipmentReference":null,'
        '"transport":{"transporterCode":"DPD-NL","trackAndTrace":"0051"}}'
    ]


def test_status_paths_and_report_names(spark):
    name_col = payloads.report_name(col(VALUE_COLUMN), datetime(2027, 1, 7, 3, 8, 9))
    assert evaluate_expressions(
        spark, ["demo", None], name_col, payloads.build_status_path(VALUE_COLUMN)
    ) == [
        ("tt_demo_Thu Jan  7 03-08-09 2027.csv", "/shared/process-status/demo"),
        (None, None),
    ]


def test_timestamp_ntz_arithmetic_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2017, 10, 15, 0, 30, 0, 1)
    timestamps = [
        dst_gap_timestamp,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime.max,
    ]
    micros = times.to_micros(VALUE_COLUMN)
    results = evaluate_expressions(
        spark,
        timestamps,
        times.from_micros(micros),
        times.whole(micros, times.DAY),
        kind="timestamp_ntz",
    )
    assert results == [
        (timestamp, (timestamp - times.EPOCH).days) for timestamp in timestamps
    ]
    assert evaluate_expressions(
        spark, timestamps[:1], times.week_start(col(VALUE_COLUMN)), kind="timestamp_ntz"
    ) == [date(2017, 10, 9)]


def test_text_normalization(spark):
    assert evaluate_expressions(
        spark, [" 12-34 aß", "-", None], text.clean_postcode(VALUE_COLUMN)
    ) == ["1234A", None, None]
    assert evaluate_expressions(
        spark, ["  ZOË   de\tWit ", " "], text.normalize_name(VALUE_COLUMN)
    ) == ["zoë de\twit", None]
    messages = [" No 12\n\tor 3 ", "\n", None]
    assert evaluate_expressions(
        spark, messages, text.message_template(VALUE_COLUMN)
    ) == ["No # or #", "(none)", "(none)"]
