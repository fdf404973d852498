"""Generate small input tables full of edge cases: ties, nulls, duplicates, key collisions and inconsistent formatting.

All names, credentials and malformed text here are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

START_TIME = datetime(2026, 2, 9)
SHOPS = [
    ("alfa", "id-a,secret-a,Alfa%,A"),
    ("outlet", " id-b , secret-b , alfa outlet , B"),
    ("café", "id-c,secret-c,CAF_,C"),
    ("under", ",,a\\_b\\c,"),
    ("idle", "id-e,secret-e,Nobody (NL),E"),
    ("short", "id-f,secret-f,Other"),
    ("unlisted", "id-g,secret-g,%,G"),
]
STOREFRONTS = (
    ["Alfa"] * 5
    + ["ALFA Outlet"] * 2
    + ["Café", "Café ", "A_B\\C", "AxB\\C", "Other", None]
)
POSTCODES = (
    ["1000AA"] * 6 + ["2000BB"] * 2 + ["0640", "1000aa", "1000 AA", " ", "", None]
)
FIRST_NAMES = ["Anna", "Anne", "Jo", "Zoë", "😀", "", None]
SURNAMES = [
    "de Vries",
    "Vries",
    "de  Vriess",
    "Berg",
    "van der Bergen",
    "van den Bergen",
    "Li",
    "",
    None,
]
EDGE_CASE_ORDER_IDS = [
    "HAND7_A",
    "12.0",
    "9223372036854775808",
    "-5_A",
    " 77 _B",
    "0",
    "",
    "_1",
    None,
]
EDGE_CASE_REFERENCES = [
    "0",
    "0",
    "",
    None,
    None,
    None,
    "inf",
    "1e400",
    "sample",
    "１０２",
    "-5",
    "box; 99999999999999999999",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "[]",
    "{}",
    "<html>",
    '{"status":"SUCC',
    '{"r":{"processStatusId":"1"}}',
    '{"a":1} x',
]
SAMPLE_MESSAGES = [
    "Item 12 is closed.",
    "Item  345 is\nclosed. ",
    'Say "when"',
    "één",
    "a",
    "b",
    "c",
    " ",
    None,
]
LOG_SHOPS = ["alfa"] * 5 + ["outlet", "café", "gone"]


def generate_messy_tables(seed):
    rng = random.Random(seed)
    headers, lines = _orders(rng)
    requests = _generate_requests(rng, lines)
    return {
        "shop_list": [("ALFA, outlet,,CAFÉ , under,missing",), ("idle,short, ,alfa",)],
        "shops": SHOPS,
        "order_headers": _add_duplicates(rng, headers),
        "order_lines": _add_duplicates(rng, lines),
        "order_changes": _add_duplicates(rng, _generate_changes(rng, headers)),
        "parcels": _parcels(rng, lines),
        "export_files": _generate_export_files(rng, lines),
        "submit_responses": _add_duplicates(rng, requests),
        "status_responses": _add_duplicates(rng, _generate_lookups(rng, requests)),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _randomly_nullify(rng, value, null_probability=0.08):
    return None if rng.random() < null_probability else value


def _random_timestamp(rng):
    microseconds = rng.choice([0, 0, 0, 1, 400_000, 999_999])
    return START_TIME + timedelta(
        hours=12 * rng.randrange(46), microseconds=microseconds
    )


def _random_recipient(rng):
    return rng.choice(FIRST_NAMES), rng.choice(SURNAMES), rng.choice(POSTCODES)


def _orders(rng):
    order_numbers = rng.choices(range(95, 500), k=260)
    order_ids = [
        rng.choice(["{}", "{}_A", "{}_B", "0{}_A", "{}_a "]).format(number)
        for number in order_numbers
    ]
    repeat_customers = [_random_recipient(rng) for _ in range(12)]
    headers, lines = [], []
    for orderid in order_ids + EDGE_CASE_ORDER_IDS:
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
            active = rng.choice([True] * 8 + [False, None])
            headers.append(
                (
                    orderid,
                    active,
                    rng.choice(STOREFRONTS),
                    _randomly_nullify(rng, _random_timestamp(rng)),
                )
            )
        order_recipient = rng.choice(
            [rng.choice(repeat_customers), _random_recipient(rng)]
        )
        for _ in range(
            60 if orderid == order_ids[0] else rng.choice([0, 1, 1, 1, 2, 2, 3])
        ):
            item_id = _randomly_nullify(rng, str(rng.randrange(1000, 1900)), 0.04)
            line_recipient = (
                order_recipient if rng.random() < 0.85 else _random_recipient(rng)
            )
            offer = _randomly_nullify(rng, f"G{rng.randrange(4)}-x-{rng.randrange(9)}")
            lines.append(
                (
                    orderid,
                    item_id,
                    "01",
                    *line_recipient,
                    offer,
                    _randomly_nullify(rng, f"0{rng.randrange(14)}"),
                )
            )
    return headers, lines


def _generate_changes(rng, headers):
    changes = []
    for change_id in rng.sample(range(1000), 200):
        orderid = rng.choice([row[0] for row in headers[:110]] + ["999_new", None])
        header = (
            rng.choice([True, True, False, None]),
            rng.choice(STOREFRONTS),
            _randomly_nullify(rng, _random_timestamp(rng)),
        )
        operation = rng.choice(["upsert", "upsert", "upsert", "DELETE", "delete"])
        changes.append(
            (
                change_id,
                orderid,
                operation,
                _random_timestamp(rng),
                *((None,) * 3 if operation == "delete" else header),
            )
        )
    return changes


def _generate_parcel_label(rng, lines):
    """Return an often malformed (number, reference, postcode, name) label for one of the first two-thirds of the order lines."""
    orderid, item_id, _, first_name, surname, postcode, *_ = rng.choice(
        lines[: len(lines) * 2 // 3]
    )
    order_number = (orderid or "").split("_")[0]
    reference_formats = [
        "{0}",
        "{0}",
        "{0}_{1}",
        "{0}_{1}",
        "{0}_x_{1}_{1}",
        "{0}_",
        " +{0}.0 _A",
        "{0}0e-1",
        "{0}.5",
    ]
    reference_formats += ["{0}1", "{2}", "Retour_{0}", "#{0} / 00{0}", "nr {0}-{2}"]
    reference = rng.choice(reference_formats).format(
        order_number, item_id, order_number[::-1]
    )
    name = rng.choice(["{} {}", " {}  {} ", "{}x {}", "{1}; {0}", "{}{}yz"]).format(
        first_name or "", surname or ""
    )
    return (
        _randomly_nullify(rng, f"{rng.randrange(900):05}", 0.12),
        reference if rng.random() < 0.75 else rng.choice(EDGE_CASE_REFERENCES),
        postcode if rng.random() < 0.8 else rng.choice(POSTCODES),
        _randomly_nullify(rng, rng.choice([name, name.upper()])),
    )


def _parcels(rng, lines):
    files = [
        [
            _generate_parcel_label(rng, lines)
            for _ in range(rng.choice([1, 2, 3, 10, 60]))
        ]
        for _ in range(36)
    ]
    for source_labels in rng.choices(files, k=14):
        copied_labels = rng.sample(
            source_labels,
            max(1, int(len(source_labels) * rng.choice([0.4, 0.5, 0.7, 1, 1]))),
        )
        files.append(
            copied_labels
            + [
                _generate_parcel_label(rng, lines)
                for _ in range(rng.choice([0, 0, 1, 3]))
            ]
        )
    records = []
    for file_index, labels in enumerate(files):
        file_name, landed_at = (
            f"{rng.choice(['a', 'B', 'ｚ', '😀'])}{file_index}.csv",
            _random_timestamp(rng),
        )
        records += [
            (*label, file_name, row_number, landed_at)
            for row_number, label in enumerate(labels, 1)
        ]
    rng.shuffle(records)
    return records


def _generate_export_text(rng, lines):
    column_names = [
        "parcel_number",
        "parcel_reference1",
        "recipient_zip",
        "recipient_name",
        "remark",
    ]
    header_columns = rng.sample(column_names, rng.choice([4, 5, 5, 5])) + rng.choice(
        [[], ["recipient_zip"]]
    )

    def format_csv_field(value):
        text = rng.choice(["", "NA", "#N/A", "null"]) if value is None else value
        needs_quotes = any(char in text for char in ';"\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    records = [";".join(map(format_csv_field, header_columns))]
    for _ in range(rng.choice([0, 5, 30, 60])):
        remark = rng.choice(
            ["", "c:\\", 'say "hi"; bye', "two\nlines", "gap\r\n\r\n;", '"', None]
        )
        values = dict(zip(column_names, (*_generate_parcel_label(rng, lines), remark)))
        fields = [
            format_csv_field(values.pop(column, "repeat")) for column in header_columns
        ]
        records.append(
            ";".join(rng.choice([fields] * 8 + [fields[:2], [*fields, "extra"], []]))
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff", line_ending])
        + line_ending.join(records)
        + rng.choice(["", line_ending])
    )


def _generate_export_files(rng, lines):
    file_names = [f"e{n}.csv" for n in range(14)] + [
        "e (1).csv",
        "e[2]{3}*.csv",
        "_e.csv",
        ".e.csv",
        "é+%20:#?.csv",
    ]
    file_names += ["e.CSV", "e.txt", "e.csv.tmp", "old/e0.csv", "day=1/e.csv"]
    landing_times = [_random_timestamp(rng) for _ in range(12)]
    files = [
        (file_name, rng.choice(landing_times), _generate_export_text(rng, lines))
        for file_name in file_names
    ]
    comma_delimited_text = "parcel_number,parcel_reference1,recipient_zip\n1,2,3\n"
    return [
        *files,
        ("empty.csv", START_TIME, ""),
        ("blank.csv", START_TIME, "\ufeff\r\n\n"),
        ("commas.csv", START_TIME, comma_delimited_text),
    ]


def _generate_requests(rng, lines):
    burst_start_times = [
        _random_timestamp(rng) - timedelta(seconds=45) for _ in range(6)
    ]
    requests = []
    for request_id in rng.sample(range(10_000), 900):
        delay = timedelta(
            minutes=rng.choice([0, 0, 1, 11, 22]), milliseconds=250 * rng.randrange(12)
        )
        process_number = rng.randrange(500)
        process_id = rng.choice(
            [str(process_number)] * 12
            + [process_number, f" p/{process_number}", "true", True, 1.5, "", None]
        )
        body = json.dumps({"processStatusId": process_id}, indent=rng.choice([None, 2]))
        requests.append(
            (
                request_id,
                rng.randrange(2),
                rng.choice(LOG_SHOPS),
                rng.choice(lines)[1],
                rng.choice(burst_start_times) + delay,
                rng.choice([250, 250, 500, 1700, 70_000, 0, -1, None]),
                rng.choice([202, 202, 202, 400, 429, 503, 503, None]),
                body if rng.random() < 0.8 else rng.choice(EDGE_CASE_BODIES),
            )
        )
    return requests


def _generate_lookups(rng, requests):
    lookups = []
    for lookup_id in rng.sample(range(10_000), 1100):
        _, run_id, shop_key, item_id, sent_at, _, _, submit_body = rng.choice(requests)
        process_id = (
            "None"
            if submit_body in EDGE_CASE_BODIES
            else str(json.loads(submit_body)["processStatusId"])
        )
        body_fields = {
            "entityId": rng.choice(
                [item_id] * 6 + [item_id and int(item_id), "other", None]
            ),
            "status": rng.choice(
                ["SUCCESS"] * 4 + ["FAILURE"] * 2 + ["PENDING", "success", 200, None]
            ),
            "errorMessage": rng.choice(SAMPLE_MESSAGES),
            rng.choice(["a.b", "Status", "orderid", "shop_key", "x`y"]): rng.choice(
                [True, "true", 2.5, "[1]"]
            ),
            "detail": rng.choice(
                [{"status": "CLOSED", "a": [1, None]}, [], 'a\\"b, \r\n']
            ),
        }
        body = json.dumps(
            {key: value for key, value in body_fields.items() if rng.random() < 0.92}
        )
        requested_at = sent_at + timedelta(
            seconds=rng.choice([-1, 0, 30, 30, 30.0005, 60, 600, 600.001])
        )
        elapsed = _randomly_nullify(rng, rng.randrange(-5, 400))
        http_status = rng.choice([200] * 7 + [404, 500, None])
        body = body if rng.random() < 0.9 else rng.choice(EDGE_CASE_BODIES)
        lookups.append(
            (
                lookup_id,
                run_id,
                shop_key,
                process_id,
                requested_at,
                elapsed,
                http_status,
                body,
            )
        )
    return lookups
