"""Gradient-boosted trees that score candidate spans, compiled to a single SQL expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    explode_outer,
    first,
    lit,
    sequence,
    when,
)

from adrank.llm.numbering import seeded_fraction
from adrank.llm.pii.candidates import KINDS, candidate_spans
from adrank.llm.pii.examples import generate_synthetic_examples
from adrank.session import materialize

CALIBRATION_FRACTION = 0.25


@dataclass(frozen=True)
class SpanModel:
    """A SQL expression scoring ``span.features`` in [0, 1], with an inclusive threshold per kind."""

    score_sql: str
    thresholds: dict[str, float]


def fit_span_model(
    annotated: DataFrame,
    max_examples: int = 200_000,
    num_trees: int = 16,
    false_negative_cost: float = 2.0,
    seed: int = 0,
) -> SpanModel:
    """Fit a span classifier on ``text`` and its ground-truth ``spans`` of ``(kind, start, end)``.

    Null ``spans`` are treated as empty. A candidate is labeled positive if it exactly matches a
    ground-truth span. At most ``max_examples`` candidates are sampled. Candidates from a quarter of
    the texts are held out from training and used to pick the minimum-cost threshold for each kind,
    where a false positive costs 1 and a false negative costs ``false_negative_cost``.
    """
    span = col("span")
    is_match = exists(
        "spans", lambda true_span: _span_key(true_span) == _span_key(span)
    )
    examples = materialize(
        annotated.select(
            "text", "spans", explode_outer(candidate_spans()).alias("span")
        )
        .filter(~span["certain"])
        .select(
            span,
            coalesce(is_match, lit(False)).cast("double").alias("label"),
            (seeded_fraction(seed, "text") < CALIBRATION_FRACTION).alias("held_out"),
            seeded_fraction(seed, "text", span).alias("draw"),
        )
        .orderBy("draw")
        .limit(max_examples)
    )
    training = examples.filter(~col("held_out"))
    if training.isEmpty():
        raise ValueError("the annotated texts hold no candidate span to learn from")
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=6, stepSize=0.3, minInstancesPerNode=3, seed=seed
    )
    model = classifier.fit(
        training.withColumn("features", array_to_vector(span["features"]))
    )

    score_sql = _score_sql(model)
    scored = examples.filter("held_out").selectExpr(
        "span.kind", "label", f"{score_sql} AS score"
    )
    return SpanModel(
        score_sql,
        dict.fromkeys(KINDS, 0.5) | _tune_thresholds(scored, false_negative_cost),
    )


@lru_cache(maxsize=1)
def default_span_model(spark: SparkSession) -> SpanModel:
    """Fit a model on synthetic examples. It is corpus-independent, so it is cached per session."""
    return fit_span_model(generate_synthetic_examples(spark))


def _span_key(span: Column) -> Column:
    return concat_ws(":", span["kind"], span["start"], span["end"])


def _tune_thresholds(scored: DataFrame, false_negative_cost: float) -> dict[str, float]:
    """Grid-search each kind's minimum-cost threshold in steps of 0.05, breaking ties toward 0.5."""
    grid = scored.withColumn("step", explode(sequence(lit(1), lit(19))))
    threshold = col("step") / 20
    label = col("label")
    cost = when(col("score") >= threshold, 1 - label).otherwise(
        label * false_negative_cost
    )
    cost_window = Window.partitionBy("kind").orderBy(
        "cost", F.abs(col("step") - 10), "step"
    )
    costs = grid.groupBy("kind", "step").agg(F.sum(cost).alias("cost"))
    return dict(
        costs.select("kind", first(threshold).over(cost_window)).distinct().collect()
    )


def _score_sql(model: GBTClassificationModel) -> str:
    terms = (
        f"{weight}D * {_tree_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for weight, tree in zip(model.treeWeights, model.trees)
    )
    return f"1 / (1 + exp(-2 * ({' + '.join(terms)})))"


def _tree_sql(lines: Iterator[str]) -> str:
    """Recursively compile a tree's ``toDebugString`` lines to SQL.

    Each node is either a leaf, or an "If" line, left subtree, "Else" line and right subtree.
    """
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_sql(lines)
    _ = next(lines)
    right_sql = _tree_sql(lines)
    return f"if(span.features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"
