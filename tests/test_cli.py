"""End-to-end tests for CLI command sequences and their exit codes."""

from __future__ import annotations
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.queries import get_all_queries
from tallyhouse.tables import RAW
from tests.support import sale, values, write_tables


@pytest.fixture
def run(warehouse):
    """Return a function that runs a CLI command against the test warehouse."""
    return lambda command, *args: main([command, "--warehouse", warehouse.root, *args])


def test_failed_check_exits_nonzero_unless_warn_only(run, tmp_path):
    source_args = [
        "--from-parquet",
        f"{write_tables(tmp_path, {RAW: [sale(1, channel='Phone')]})}/{RAW.name}.parquet",
    ]
    assert run("build", *source_args) == 1
    assert (
        run(
            "build",
            *source_args,
            "--mode",
            "missing-only",
            "--warn-only",
            "dim_retailers.channel.allowed_channels",
        )
        == 0
    )
    assert run("check") == 1


def test_runs_query_by_name(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, {RAW: [sale(1), sale(2, channel="Phone")]})
    assert main(["query", "check_allowed_channels", "--tables", data_dir]) == 0
    assert "|Phone" in capsys.readouterr().out


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_queries() if f"| `{name}` |" not in readme] == []


@pytest.mark.parametrize("command", ["build", "check", "compact"])
def test_missing_warehouse_is_reported_and_not_created(run, warehouse, command):
    with pytest.raises(SystemExit, match=warehouse.root):
        run(command)
    assert not Path(warehouse.root).exists()
