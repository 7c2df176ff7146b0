import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adrank.llm.kernels.threshold import SortedLists, search_block
from adrank.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from adrank.llm.vector_search import quantize, top_k_search
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_id, k):
    candidate_ids = (i for i in vectors if i != query_id)
    scores = sorted(
        (-sum(a * b for a, b in zip(vectors[i], vectors[query_id])), i)
        for i in candidate_ids
    )
    return [
        (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 10**6), st.integers(1, 300), st.integers(1, 4), st.integers(1, 12)
)
def test_early_termination_matches_brute_force_with_ties(seed, num_vectors, dim, k):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(num_vectors)
    vectors = rng.integers(-3, 4, (num_vectors, dim))
    neighbor_ids, scores, _ = SortedLists(ids, vectors).search(vectors[0], ids[0], k)
    expected = brute_force_knn(dict(zip(ids, vectors)), ids[0], k)
    assert list(zip(neighbor_ids, scores)) == [row[2:] for row in expected]


@settings(max_examples=150, deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(0, 30), st.integers(0, 30))
def test_scores_are_exact_at_every_magnitude(seed, query_bits, row_bits):
    rng = np.random.default_rng(seed)
    query = (2**query_bits + rng.integers(-3, 4, 3)).tolist()
    rows = (2**row_bits + rng.integers(-3, 4, (40, 3))).tolist()
    query_table = pa.table({"vec_id": [-1], "vector": [query]})
    result = search_block(
        query_table, pa.table({"vec_id": range(40), "vector": rows}), 5
    ).to_pydict()
    expected = brute_force_knn(dict(enumerate([query, *rows], -1)), -1, 5)
    assert list(zip(result["vec_id"], result["score"])) == [row[2:] for row in expected]


def test_score_bound_terminates_search_early():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    assert SortedLists(np.arange(20_000), vectors).search(vectors[0], 0, 10)[2] < 3_000


def test_merged_block_results_match_brute_force(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (240, 5)).tolist())
    )
    vectors |= dict.fromkeys(range(0, 240, 3), [2, 2, 0, -1, 1])
    vectors_df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, vector array<long>"
    )
    result_df = top_k_search(
        vectors_df.filter("vec_id < 12"),
        vectors_df,
        7,
        rows_per_block=50,
        queries_per_block=5,
    )
    assert_rows_equal(
        result_df,
        [
            row
            for query_id in range(12)
            for row in brute_force_knn(vectors, query_id, 7)
        ],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (1, [0.5, -0.0001]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [1.0, 1.0, 1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("-inf"), 1.0]),
        (9, [1e30, 1.0]),
        (10, [-(2.0**20), 2.0**20]),
        (None, [1.0, 1.0]),
    ]
    valid_vectors = {
        1: [512, -1],
        2: [0, 0],
        3: [],
        4: [1024] * 3,
        10: [-(2**30), 2**30],
    }
    vectors_df = quantize(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    )
    expected = [
        row
        for query_id in valid_vectors
        for row in brute_force_knn(valid_vectors, query_id, 10)
    ]
    assert_rows_equal(top_k_search(vectors_df, vectors_df), expected)
    empty_df = quantize(spark.createDataFrame([], EMBEDDINGS_SCHEMA))
    assert (
        top_k_search(vectors_df, empty_df).count()
        == top_k_search(empty_df, vectors_df).count()
        == 0
    )


def test_query_matches_reference_sql(corpus):
    assert_matches_sql(
        nearest_vectors(corpus.spark, corpus.folder), NEAREST_VECTORS_SQL, corpus.folder
    )
