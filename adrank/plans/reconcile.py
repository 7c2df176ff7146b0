"""Detect drift between the serving database and the result tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from adrank.models import Model, Rankings
from adrank.operators.ranking import union_rankings
from adrank.operators.skew import lookup_join
from adrank.schemas import KEY
from adrank.session import materialize
from adrank.sources.tables import write_table

SIDES = ("stored", "published")


class ReconciliationResult(NamedTuple):
    """The mismatched keys and the (``model``, ``date``) pairs to republish."""

    differences: DataFrame
    days: DataFrame


def reconcile(
    stored: Rankings, published: Rankings, output_dir: str
) -> ReconciliationResult:
    """Compare the rankings by key and write the dates to republish to ``<output_dir>/republish``.

    A mismatched key is ``missing`` from the database, ``extra`` in it, or ``different`` in a
    metric. Publishing never deletes rows, so extra rows alone do not trigger a republish. Neither
    input is modified.
    """
    mismatches = {
        model: _find_mismatches(model, stored[model], published[model])
        for model in stored
    }
    differences = materialize(union_rankings(mismatches))
    to_republish = (
        differences.filter(col("issue") != "extra").select("model", "date").distinct()
    )
    days = write_table(to_republish, f"{output_dir}/republish")
    flagged = lookup_join(
        differences, days.withColumn("republish", lit(True)), days.columns, "left"
    )
    metrics = (
        f"{side}_{name}" for side in SIDES for model in stored for name in model.metrics
    )
    report = flagged.fillna({"republish": False}).select(
        "model", *KEY, "issue", *metrics, "republish"
    )
    return ReconciliationResult(report, days)


def _find_mismatches(
    model: Model, stored: DataFrame, published: DataFrame
) -> DataFrame:
    left, right = (
        df.select(*KEY, struct(*model.metrics).alias(side))
        for side, df in zip(SIDES, (stored, published))
    )
    issue = (
        when(col("published").isNull(), "missing")
        .when(col("stored").isNull(), "extra")
        .when(col("stored") != col("published"), "different")
    )
    metrics = (
        col(side)[name].alias(f"{side}_{name}")
        for side in SIDES
        for name in model.metrics
    )
    joined = left.join(right, list(KEY), "full").select(
        *KEY, issue.alias("issue"), *metrics
    )
    return joined.filter(col("issue").isNotNull())
