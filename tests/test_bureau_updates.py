"""Tests that merging deliveries is order-independent, idempotent and safe to interrupt."""

from datetime import UTC, datetime

import pytest

from loanlens.errors import DataQualityError
from loanlens.operators.lookups import create_local_df
from loanlens.plans.ingest import load_deliveries
from loanlens.sources.deliveries import select_accepted_reports, validate_lines
from loanlens.sources.schemas import BUREAU_BALANCE, DELIVERY_LINES
from tests.awkward_tables import make_report_line


def make_delivery_df(spark, *lines):
    sent_at = datetime(2024, 3, 1, tzinfo=UTC)
    rows = [
        ("f.csv", line_number, sent_at, line)
        for line_number, line in enumerate(lines, start=2)
    ]
    return create_local_df(spark, rows, DELIVERY_LINES)


def test_strict_load_writes_nothing_when_a_line_is_rejected(spark, tmp_path):
    lines_df = make_delivery_df(spark, make_report_line(1, 2), make_report_line("", 2))
    with pytest.raises(DataQualityError, match="line 3: missing_key"):
        load_deliveries(lines_df, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
    (quarantined,) = load_deliveries(lines_df, str(tmp_path))["quarantine"].collect()
    assert (quarantined.line_text, quarantined.reject_reason) == (
        make_report_line("", 2),
        "missing_key",
    )
