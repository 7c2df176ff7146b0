import random
from collections import Counter
from itertools import combinations

import pytest

from adrank.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    link_near_duplicates,
)
from adrank.llm.queries import near_duplicate_classes
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    dicts,
    documents,
    generate_text,
    split_words,
)


def brute_force_clusters(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    degrees, clusters = Counter(), {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        sizes = sorted((len(shingles[a]), len(shingles[b])))
        if 5 * sizes[0] >= 4 * sizes[1] and 9 * len(
            shingles[a] & shingles[b]
        ) >= 4 * sum(sizes):
            degrees.update((a, b))
            if clusters[a] is not clusters[b]:
                clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [(i, min(clusters[i]), degrees[i], len(clusters[i])) for i in texts]


def test_banding_picks_longest_bands_that_meet_target_recall():
    assert SimilarityConfig().banding() == (29, 5)
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.1, max_hashes=8).banding()


def test_splitting_large_group_into_blocks_preserves_all_links(spark, no_broadcast):
    rng, texts = random.Random(0), {}
    for doc_id in range(420):
        words = generate_text(0 if doc_id % 2 else doc_id % 60, 120).split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(120)] = f"edit{rng.randrange(9)}"
        texts[doc_id] = " ".join(words)
    # Add a chain where only adjacent documents are similar, a pair exactly at the similarity
    # threshold, and short texts.
    chain = [f"w{i}" for i in range(400)]
    texts |= {1000 + i: " ".join(chain[8 * i : 8 * i + 100]) for i in range(25)}
    texts |= {2000: "a b c d e f g h", 2001: "a b c d e f g h i", 2002: "a b c d e f g"}
    texts |= {2003: "a  b", 2004: "a\nb", 2005: "A b"}
    docs = documents(spark, list(texts.items())).repartition(3)
    assert_rows_equal(
        link_near_duplicates(docs, SimilarityConfig(block_weight=12_000)),
        brute_force_clusters(texts),
    )


def test_handles_edge_cases(odd_documents):
    singletons = [(doc_id, doc_id, 0, 1) for doc_id in (3, 4, 5, 6, 7, None, 10, -11)]
    duplicates = [(1, 1, 1, 2), (2, 1, 1, 2), (8, 8, 1, 2), (8, 8, 1, 2)]
    assert_rows_equal(link_near_duplicates(odd_documents), singletons + duplicates)


def test_keeps_one_row_per_cluster(odd_documents):
    result = drop_near_duplicates(odd_documents)
    rows = dicts(result)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        [1, 3, 4, 5, 6, 7, 8, None, 10, -11]
    )
    assert_extra_columns_preserved(result, rows)


def test_handles_empty_input(no_documents):
    assert link_near_duplicates(no_documents).count() == 0


def test_query_matches_brute_force(corpus):
    texts = {row["doc_id"]: row["text"] for row in dicts(corpus.documents)}
    assert_rows_equal(
        near_duplicate_classes(corpus.spark, corpus.folder), brute_force_clusters(texts)
    )
