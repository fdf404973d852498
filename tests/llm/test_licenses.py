"""Tests for license detection. All copyright holders are fictional."""

import random
import textwrap

from shipmatch.llm.known_licenses import LICENSE_TEXTS_DIR, load_known_licenses
from shipmatch.llm.licenses import document_licenses, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_executed_plan, rows

MIT, BSD = (
    (LICENSE_TEXTS_DIR / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause")
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_matching_ignores_only_insignificant_differences(spark, tmp_path):
    commented_mit = textwrap.indent(
        textwrap.fill(MIT.replace("sublicense", "sub-licence").replace('"', "”"), 50),
        " * ",
    )
    bulleted_bsd = (
        BSD.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("HOLDER OR", "OWNER OR")
        .replace(" and ", " & ")
    )
    cases = {
        f"MIT License\r\n\r\nCopyright (c) 2020 Ann Example\r\n\r\n{MIT.upper()}": (
            "MIT",
            "permissive",
            True,
        ),
        f"/* © Example Ltd\n{commented_mit} */": ("MIT", "permissive", True),
        f"Copyright 1999-2004, Example. All rights reserved.\n\n{bulleted_bsd}": (
            "BSD-3-Clause",
            "permissive",
            True,
        ),
        MIT.replace("free of charge", "for a fee"): ("", None, False),
        f"{MIT}\nNot for military use.": ("", None, False),
        "A\nThis file is distributed under the GNU General Public Licence v3.\nB": (
            "GPL-3.0",
            "copyleft",
            False,
        ),
        "Intro.\n\nLicensed under the Apache\nLicense, Version\n2.0.\n\nMore.": (
            "Apache-2.0",
            "permissive",
            False,
        ),
        "// SPDX-License-Identifier: MIT\nLicensed under CC BY-NC 4.0.": (
            "CC-BY-NC-4.0,MIT",
            "restricted",
            False,
        ),
        f"{random_text(random.Random(1), 30_000)}\n(C) 2021 Example. All Rights Reserved!": (
            ALL_RIGHTS_RESERVED,
            "proprietary",
            False,
        ),
        "It was never released under the MIT License.": ("", None, False),
        "Licensed under the Apache License, Version 1.1.": ("", None, False),
        **dict.fromkeys(
            [*EDGE_CASE_TEXTS, "Copyright 2020 Example", "---"], ("", None, False)
        ),
    }
    result = document_licenses(
        spark, write_corpus(tmp_path, documents=enumerate(cases))
    )
    assert rows(result) == [
        (doc_id, *expected) for doc_id, expected in enumerate(cases.values())
    ]
    assert (
        "Python" not in (plan := get_executed_plan(result))
        and "BroadcastHashJoin [digest" in plan
    )


def test_each_known_license_text_matches_only_its_own_license(spark):
    result = scan_licenses(
        load_known_licenses(spark).withColumnRenamed("license", "doc_id")
    )
    assert result.filter("licenses != array(doc_id) OR NOT is_license_text").isEmpty()


def test_custom_catalog_returns_one_result_per_input_row(spark):
    catalog = spark.createDataFrame(
        [("Own", "restricted", text) for text in ("Ask first.", "ASK FIRST", "", None)]
    )
    docs = make_corpus_df(
        spark,
        "documents",
        [(1, "ask, first"), (1, "other"), (1, ""), *[(None, "Ask first")] * 2],
    )
    docs = with_conflicting_columns(docs, "lines", "digest", "category")
    result = scan_licenses(docs, catalog.toDF("license", "category", "text"))
    assert rows(result, "doc_id", "licenses") == [
        (1, []),
        (1, []),
        (1, ["Own"]),
        (None, ["Own"]),
        (None, ["Own"]),
    ]
    assert scan_licenses(docs.limit(0)).isEmpty()
