"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from faregrid.__main__ import main
from tests.conftest import data_dir


def test_runs_a_job(spark, capsys):
    main(["zone_seed_tests", data_dir("sf0.001"), "--show", "2"])
    out = capsys.readouterr().out
    assert "zone_seed_tests: 5 rows" in out
