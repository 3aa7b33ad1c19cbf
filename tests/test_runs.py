"""Tests for how pipeline runs handle failures and deployed artifacts."""

import pytest

from repurchase.errors import UnreadableInputError
from repurchase.plans import runs
from repurchase.sources.export import HEADER
from tests.shops import csv_line
from tests.support import make_line, transactions


def test_failed_step_is_retried_once(spark, tmp_path):
    attempts = []

    def read_flaky_source():
        attempts.append(len(attempts))
        if len(attempts) == 1:
            raise UnreadableInputError("The source is away.")
        return transactions(spark, [make_line()])

    assert (
        runs.run_daily_pipeline(
            read_flaky_source, runs.Workspace(str(tmp_path)), retry_delay=0
        )
        is None
    )
    assert attempts == [0, 1] and {path.name for path in tmp_path.iterdir()} == {
        "mart",
        "serving",
    }


def test_pipeline_aborts_when_step_fails_twice(tmp_path):
    def read_unavailable_source():
        raise UnreadableInputError("The source is away.")

    with pytest.raises(UnreadableInputError):
        runs.run_daily_pipeline(
            read_unavailable_source, runs.Workspace(str(tmp_path)), retry_delay=0
        )
    assert not list(tmp_path.iterdir())
