"""Tests for staging files from input directories. All files, including malformed ones, are synthetic."""

from datetime import date

import pytest

from martwright.errors import MissingInputError
from martwright.sources.inbox import open_inbox
from martwright.tables import INBOX_FILES, STG_CLIENTS, STG_SITE_MONITORING
from tests.support.comparing import collect_sorted_rows

DAY = date(2026, 4, 1)


def read_staged_clients(warehouse) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_rows(
            warehouse.read(STG_CLIENTS), "line_id", "id", "name"
        )
    ]


def test_open_inbox_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(MissingInputError):
        open_inbox(spark, str(tmp_path / "nowhere"))
