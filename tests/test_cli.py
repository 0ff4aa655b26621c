"""Tests for the CLI commands, in the order a new user would run them."""

import json

import pytest

from martwright import tables
from martwright.cli import main
from tests.support.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    """Run a command, assert that it succeeds, and return its JSON summary (or stdout if there is none)."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        stdout = capsys.readouterr().out
        last_line = stdout.rstrip().rpartition("\n")[2]
        return json.loads(last_line) if last_line.startswith(("{", "[")) else stdout

    return run_command


def test_builds_spend_rating_from_sample_orders(spark, run, warehouse, tmp_path):
    assert run("init", warehouse.root) == {}
    assert (
        run("reload-orders", "--sample", 5, 200, "--warehouse", warehouse.root)[
            "raw_orders"
        ]
        == 200
    )
    assert run("client-spend", "--warehouse", warehouse.root) == {"rows": 5}
    run("query", warehouse.root, "client_spend_rating", "--output", tmp_path / "rating")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rating")), "spend_rank"
    ) == [(1,), (2,), (3,), (4,), (5,)]


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "platform_stats" in capsys.readouterr().out
