"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

import os

from eventide.__main__ import JOBS, main
from tests.conftest import data_root


def test_list_and_run(spark, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS) and "vip_clients" in listed
    assert main(["sales_per_city", os.path.join(data_root(), "sf0.01"), "--show", "3"]) == 0
    assert "storecity" in capsys.readouterr().out
