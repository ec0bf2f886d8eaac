"""The command line lists the jobs and runs one into a folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from sigflow.__main__ import main
from sigflow.jobs import all_jobs


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(all_jobs())
