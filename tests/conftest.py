import os
import sys
import uuid
from pathlib import Path

import pytest

from adrank import build_session
from adrank.sources.store import Store
from adrank.sources.tables import Tables
from tests.odd_tables import write_tables

pytest.register_assert_rewrite("tests.comparing")

# The suite compiles thousands of plans, and Hadoop spawns a process for every local file it writes.
JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
    *["-Djdk.lang.Process.launchMechanism=VFORK"] * (sys.platform == "linux"),
)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    # Retry each failed task once to mimic cluster behavior.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample(spark):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return Tables(spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Tables(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request):
    """Parametrize over all datasets. The edge-case one (``odd``) also exercises salted joins."""
    if request.param == "odd":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


@pytest.fixture
def given(spark, tmp_path_factory):
    """Return a factory that builds tables from rows keyed by table name; other tables are empty."""
    return lambda **rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("given"), **rows)
    )


@pytest.fixture
def stages_of(spark):
    """Return a function that runs an action and reports the task count of each executed stage."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_tasks_per_stage(action):
        group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup(group_id)))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return [
            stage.numCompletedTasks
            for stage in stages
            if stage and stage.numCompletedTasks
        ]

    return count_tasks_per_stage


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written while this fixture is active."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def write_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return plans
