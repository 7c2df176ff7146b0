"""Tests for scratch tables and concurrent job execution."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from adrank.session import scratch_table, run_concurrently


def test_scratch_table_is_cleaned_up_on_exception(spark):
    with pytest.raises(InterruptedError), scratch_table(spark.range(5)) as df:
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert df.count() == 5 and all(file.exists() for file in files)
        raise InterruptedError
    assert files and not any(file.parent.exists() for file in files)


def test_run_concurrently_raises_first_failure_and_logs_others(spark, caplog):
    def fail(name):
        raise ValueError(f"{name} is broken")

    with pytest.raises(ValueError, match="first is broken"):
        run_concurrently(spark, fail, ["first", "second"])
    assert "second is broken" in caplog.text
