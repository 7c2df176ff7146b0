"""Tests that Spark task retries neither drop nor duplicate rows."""

import pytest
from pyspark import TaskContext

from adrank.functions.dates import day_range
from adrank.operators.events import filter_events
from adrank.operators.ordering import add_row_numbers
from adrank.plans.backfill import run_range
from tests.comparing import assert_rows_equal


@pytest.fixture
def flaky(tmp_path_factory):
    """Provide a DataFrame wrapper that fails each task's first attempt after it emits its rows."""
    failure_marker_dir = tmp_path_factory.mktemp("deaths")

    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0:
            (failure_marker_dir / str(task.taskAttemptId())).touch()
            raise ConnectionError("the executor is gone")

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert any(failure_marker_dir.iterdir())


def test_row_numbers_are_correct_after_task_retries(spark, flaky):
    numbered_df = add_row_numbers(flaky(spark.range(999, -1, -1).orderBy("id")), "line")
    assert_rows_equal(numbered_df, [(i + 1, i) for i in range(1000)])
