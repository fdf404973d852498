"""Test that every exact (non-approximate) report matches its SQL definition."""

import pytest

from shipmatch.catalog import reports
from shipmatch.definitions import PACKAGE_DIR, definition
from tests.support import assert_equals_sql

REPORTS_WITH_SQL = sorted(
    reports().keys() & {path.stem for path in PACKAGE_DIR.rglob("*.sql")}
)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_messy_tables(spark, messy_dir, name):
    assert (
        assert_equals_sql(
            reports()[name](spark, messy_dir), messy_dir, definition(name)
        )
        > 0
    )


@pytest.mark.parametrize(
    "name", ["shipment_match", "audit_report", "export_layouts", "outage_episodes"]
)
def test_report_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert (
        assert_equals_sql(
            reports()[name](spark, sample_dir), sample_dir, definition(name)
        )
        > 0
    )
