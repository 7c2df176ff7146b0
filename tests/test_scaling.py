"""Scalability tests that inspect query plans and partitioning."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, get, lit, spark_partition_id, when
from adrank.operators.events import filter_events, filter_period
from adrank.operators.lookups import recommendations
from adrank.operators.skew import fits_broadcast, lookup_join, salted_join
from adrank.queries import catalog
from adrank.queries.defaults import RUN_DATE
from adrank.session import build_session, get_checkpoint_dir, new_scratch_dir
from tests.comparing import assert_rows_equal, rows_of

TOP_K_QUERIES = [
    "top_ctr",
    "top_product",
    "rolling_week_top_ctr",
    "decayed_top_product",
    "confident_top_ctr",
    "unadvertised_products",
    "blended_recommendations",
    "network_top_products",
    "next_day_backtest",
    "list_size_sweep",
    "cutoff_ties",
]


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def widest_stage(spark, given, stages_of, monkeypatch):
    """Provide a helper that returns a query's maximum tasks per stage, at 20 rows per task."""
    monkeypatch.setattr("adrank.operators.spreading.ROWS_PER_TASK", 20)

    def get_max_stage_tasks(query_name, products_per_core):
        products = range(products_per_core * spark.sparkContext.defaultParallelism)
        tables = given(
            advertisers=[("a",)],
            ads_views=[("a", f"p{i}", "click", str(RUN_DATE)) for i in products],
            product_views=[("a", f"p{i}", str(RUN_DATE)) for i in products],
        )
        return max(
            stages_of(lambda: catalog()[query_name](spark, tables.folder).collect())
        )

    return get_max_stage_tasks


def test_rolling_week_parallelism_scales_with_product_count(widest_stage):
    assert widest_stage("rolling_week_top_ctr", 12) > 2 * widest_stage(
        "rolling_week_top_ctr", 4
    )


def test_forecast_parallelism_scales_with_product_count(widest_stage):
    assert widest_stage("view_forecast", 12) > 2 * widest_stage("view_forecast", 4)


def test_only_small_tables_are_broadcastable(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**12))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "join", [lookup_join, lambda *args: salted_join(*args, spread_by="id")]
)
@pytest.mark.parametrize("identical", [False, True])
def test_skewed_join_key_is_distributed_across_partitions(spark, join, identical):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(90_000, numPartitions=64).withColumn("key", key)
    if identical:
        df = df.withColumn("id", col("key"))
    lookup_df = spark.range(1000).toDF("key")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        sizes = dict(
            join(df, lookup_df, ["key"]).groupBy(spark_partition_id()).count().collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert sum(sizes.values()) == 90_000
    assert max(sizes.values()) < 18_000


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_unsalted_join(spark, how):
    """Cover three hot keys: one with two matches, one with no match, and null."""
    key = get(array(lit(0), lit(-1), lit(None), col("id") % 900), col("id") % 4)
    df = spark.range(20_000).withColumn("key", key)
    lookup_df = (
        spark.range(501)
        .select((col("id") % 500).cast("int"), "id")
        .toDF("key", "value")
    )
    expected = rows_of(df.join(lookup_df, "key", how))
    assert_rows_equal(lookup_join(df, lookup_df, ["key"], how), expected)
    assert_rows_equal(salted_join(df, lookup_df, ["key"], "id", how), expected)


def test_cluster_config_overrides_session_defaults(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    spark.conf.set(conf_key, "false")
    assert build_session().conf.get(conf_key) == "false"
    spark.conf.unset(conf_key)
    assert build_session().conf.get(conf_key) == "true"


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_dir(spark, "x").startswith(get_checkpoint_dir(spark))
    assert new_scratch_dir(spark, "x") != new_scratch_dir(spark, "x")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
