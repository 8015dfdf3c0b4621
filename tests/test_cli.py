"""The command-line runner finds the jobs and converts their parameters."""

from __future__ import annotations

from pathlib import Path

from farebox import cli
from farebox.plans import warehouse


def test_parameters_take_the_default_types():
    params = cli._parse_params(warehouse.best_month_by_zone, ["year=2023", "service=Yellow"])
    assert params == {"year": 2023, "service": "Yellow"}


def test_list_command(capsys):
    assert cli.main(["list"]) == 0
    assert "monthly_zone_revenue:" in capsys.readouterr().out
