"""k-NN toxicity scoring, with the nearest labelled examples returned as evidence.

Toxicity usually depends on a few words, so cosine similarity over all words would be dominated by
topic. Texts are therefore compared on terms chosen by supervised feature selection (Yang and
Pedersen, 1997), plus one catch-all feature for all words, which limits the effect of an isolated
term. Each term's TF-IDF weight is scaled by its gain, so terms supported by few examples count for
less than reliable ones. The nearest-neighbour search is exact in this feature space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode,
    get,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    size,
    when,
)

from adrank.llm.columns import text_or_empty, unwrap_rows, wrap_rows
from adrank.llm.kernels.block_max import (
    BlockMaxIndex,
    compute_knn_votes,
    votes_of_others,
)
from adrank.llm.kernels.terms import list_terms, tally_terms, term_vectors
from adrank.llm.near_duplicates import link_near_duplicates
from adrank.llm.numbering import seeded_fraction
from adrank.session import materialize

# Critical value of the G-test at p = 0.01.
SIGNIFICANCE_THRESHOLD = 6.63
# A term's smoothed toxic rate must close at least MIN_GAIN of the gap between the prior and 1.
PRIOR_PSEUDOCOUNT = 3
MIN_GAIN = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples and a logistic calibration from k-NN vote to probability."""

    vocabulary: list[str]
    index: BlockMaxIndex
    k: int
    slope: float
    intercept: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    k: int = 10,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    max_postings: int = 2_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    The model is sent to every task, so its size is bounded: a seeded sample of at most
    ``max_examples`` labelled rows, downsampled to about ``max_postings`` postings, over at most
    ``max_terms`` terms. Document frequencies are computed over all documents. The calibration is
    fitted on the examples' leave-one-out votes.

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. With no
    examples, every score is 0.5. Other columns are not read.
    """
    sampled_labels = materialize(
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
        .orderBy(seeded_fraction(seed, "doc_id"))
        .limit(max_examples)
    )
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    texts = texts.join(broadcast(sampled_labels), "doc_id", "left")
    gains = _select_predictive_terms(texts.filter(isnotnull("label")), max_terms)
    vocabulary = list(gains)

    vectors = materialize(
        texts.select("doc_id", "label", _vectorize_text(vocabulary).alias("vector"))
    )
    examples = vectors.filter(isnotnull("label"))
    num_postings = examples.agg(F.sum(size("vector.terms"))).first()[0] or 1
    examples = examples.filter(
        seeded_fraction(seed + 1, "doc_id") < max_postings / num_postings
    )
    # Cluster examples by their highest-gain term to keep the block-max bounds tight.
    sort_keys = {
        "surest": get("vector.terms", 0),
        "draw": seeded_fraction(seed, "doc_id"),
    }
    sorted_examples = (
        examples.withColumns(sort_keys)
        .toArrow()
        .sort_by([(key, "ascending") for key in sort_keys])
    )
    index = BlockMaxIndex(
        sorted_examples["doc_id"].combine_chunks(),
        sorted_examples["label"].to_numpy(),
        sorted_examples["vector"].combine_chunks(),
        _compute_idf(vectors, len(vocabulary) + 1) * [*gains.values(), 1],
    )
    votes = examples.mapInArrow(
        partial(votes_of_others, index, k), "vote double, label int"
    )
    return ToxicityModel(vocabulary, index, k, *_calibrate(votes))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``evidence_ids`` and ``evidence_cosines`` per full text, without a shuffle.

    The evidence lists the nearest examples, with ties broken by index order. A text with no words,
    such as a null or empty one, has no evidence and gets the score of a non-toxic vote.

    Only the text is read, so duplicate rows are kept with equal scores, and empty input gives empty
    output. Other columns pass through, unless an output column of the same name overwrites them.
    """
    vocabulary = model.vocabulary
    index = model.index
    k = model.k

    @arrow_udf("vote double, evidence_ids array<long>, evidence_cosines array<double>")
    def knn_vote_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            compute_knn_votes(index, vectors, k)
            for vectors in term_vectors(batches, vocabulary)
        )

    votes = wrap_rows(documents, ballot=knn_vote_udf(text_or_empty("text"))).select(
        "row", "ballot.*"
    )
    score = 1 / (1 + exp(-model.slope * col("vote") - model.intercept))
    return unwrap_rows(
        votes.withColumn("score", score), "score", "evidence_ids", "evidence_cosines"
    )


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the terms significantly associated with toxicity and their gains, highest first.

    The gain is the fraction of the gap between the prior and 1 that the smoothed toxic rate closes.

    Every rare word in a toxic text would look predictive if the text had many near duplicates, so
    texts with the same near-duplicate class and label count as one text with all of their terms.
    """
    examples = _with_duplicate_classes(examples)
    class_labels = examples.select("class_id", "label").distinct()
    total_count, toxic_count = class_labels.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    if not 0 < toxic_count < total_count:
        return {}
    doc_freq = col("texts")
    positives = col("positives")
    prior = toxic_count / total_count

    def g_contribution(num_toxic: Column, group_size: Column) -> Column:
        cells = ((num_toxic, prior), (group_size - num_toxic, 1 - prior))
        return sum(
            when(n > 0, 2 * n * log(n / group_size / p)).otherwise(0) for n, p in cells
        )

    g_statistic = g_contribution(positives, doc_freq) + g_contribution(
        toxic_count - positives, total_count - doc_freq
    )
    precision = (positives + PRIOR_PSEUDOCOUNT * prior) / (doc_freq + PRIOR_PSEUDOCOUNT)
    terms = (
        _partial_term_counts(examples)
        .groupBy("term")
        .agg(F.sum(doc_freq).alias("texts"), F.sum(positives).alias("positives"))
        .filter(precision >= prior + MIN_GAIN * (1 - prior))
        .filter(g_statistic >= SIGNIFICANCE_THRESHOLD)
    )
    gains = terms.select("term", ((precision - prior) / (1 - prior)).alias("gain"))
    return dict(gains.orderBy(desc("gain"), "term").take(max_terms))


def _with_duplicate_classes(examples: DataFrame) -> DataFrame:
    """Add ``class_id`` and ``class_size``. Ids are reassigned, as different texts may share one."""
    with_unique_ids = materialize(
        examples.withColumn("doc_id", monotonically_increasing_id())
    )
    return with_unique_ids.join(
        materialize(link_near_duplicates(with_unique_ids)), "doc_id"
    )


def _partial_term_counts(examples: DataFrame) -> DataFrame:
    """Return partial ``texts`` and ``positives`` counts per ``term``, once per class and label."""
    singletons = examples.filter("class_size = 1").select("text", "label")
    duplicate_counts = (
        examples.filter("class_size > 1")
        .select("text", "class_id", "label")
        .mapInArrow(list_terms, "class_id long, label int, term string")
        .distinct()
        .select("term", lit(1).alias("texts"), col("label").alias("positives"))
    )
    return singletons.mapInArrow(
        tally_terms, "term string, texts long, positives long"
    ).union(duplicate_counts)


def _vectorize_text(vocabulary: list[str]) -> Column:
    @arrow_udf("terms array<int>, counts array<long>")
    def vectorize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return term_vectors(batches, vocabulary)

    return vectorize_udf("text")


def _compute_idf(vectors: DataFrame, num_terms: int) -> np.ndarray:
    """Compute the inverse document frequency of each term."""
    doc_freqs = (
        vectors.select(explode("vector.terms").alias("term")).groupBy("term").count()
    )
    freq_table = doc_freqs.toArrow()
    idf = np.zeros(num_terms)
    term_ids, doc_counts = (freq_table[name].to_numpy() for name in ("term", "count"))
    idf[term_ids] = 1 + np.log(vectors.count() / doc_counts)
    return idf


def _calibrate(votes: DataFrame) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on a histogram of votes rounded to 3 decimals."""
    histogram = votes.groupBy(F.round("vote", 3), "label").count().collect()
    vote, label, count = np.array(sorted(histogram), dtype=float).reshape(-1, 3).T
    toxic_count = count @ label
    clean_count = count @ (1 - label)
    target = np.where(
        label == 1, (toxic_count + 1) / (toxic_count + 2), 1 / (clean_count + 2)
    )
    features = np.stack([vote, np.ones_like(vote)])
    weights = np.zeros(2)
    for _ in range(50):
        fitted = 1 / (1 + np.exp(-weights @ features))
        hessian = (
            features * count * fitted * (1 - fitted)
        ) @ features.T + 1e-6 * np.eye(2)
        weights += np.linalg.solve(
            hessian, features @ (count * (target - fitted))
        ).clip(-2, 2)
    return float(weights[0]), float(weights[1])
