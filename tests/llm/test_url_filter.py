import random
import re
from collections import Counter
from itertools import combinations

from adrank.llm.queries import URL_RULES, url_verdicts
from adrank.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListRule,
    apply_list_rules,
    classify_urls,
    mine_association_rules,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    dicts,
    get_physical_plan,
    with_conflicting_columns,
)

LABELLED_URLS_SCHEMA = "url string, verdict string"


def brute_force_rules(examples, min_support, min_confidence):
    candidates = [
        (antecedent, verdict)
        for tokens, verdict in examples
        for size in range(1, len(tokens) + 1)
        for antecedent in combinations(sorted(tokens), size)
    ]
    antecedent_counts = Counter(antecedent for antecedent, _ in candidates)
    min_count = min_support * len(examples)
    confidences = {
        rule: n / antecedent_counts[rule[0]]
        for rule, n in Counter(candidates).items()
        if n >= min_count
    }
    return [
        (antecedent, verdict, confidence)
        for (antecedent, verdict), confidence in confidences.items()
        if confidence >= min_confidence
        and all(
            confidences.get((s, verdict), 0) < confidence
            for s in combinations(antecedent, len(antecedent) - 1)
        )
    ]


def test_longest_matching_list_rule_takes_precedence(spark):
    cases = [
        (
            "http://a.example.com/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "x://A.WWW.Example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
        ("http://net/fr/a\nb://c/d", "net", "/fr/a\nb://c/d", "net/fr/", BLOCK),
        ("http://ÄB.net/es", "Äb.net", "/es", None, None),
        ("example.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    assert_rows_equal(
        apply_list_rules(
            spark.createDataFrame([c[:1] for c in cases], "url string"), URL_RULES
        ),
        cases,
    )


def test_mined_rules_match_brute_force_and_classify_unlisted_urls(spark, no_broadcast):
    # Synthetic URLs: "free" only triggers a block when combined with "bets".
    examples = [
        (
            (f"host:{a}", f"host:{b}", f"path:{c}"),
            BLOCK if (a, b) == ("free", "bets") or c == "pills" else ALLOW,
        )
        for a in ("free", "city", "open")
        for b in ("bets", "books", "news")
        for c in ("home", "home", "shop", "pills")
    ]
    rows = [
        ("http://{}.{}/{}".format(*(t[5:] for t in tokens)), verdict)
        for tokens, verdict in examples
    ]
    labelled_df = spark.createDataFrame(
        [*rows, ("http://free.bets/", None)], LABELLED_URLS_SCHEMA
    )
    rules_df = mine_association_rules(labelled_df, min_support=0.05, min_confidence=0.9)

    expected = brute_force_rules(examples, 0.05, 0.9)
    assert_rows_equal(rules_df.select("needs", "verdict", "confidence"), expected)

    expected_verdicts = [
        ("http://free-bets.org/new", BLOCK, "host:bets host:free"),
        ("http://free-bets.org/new", BLOCK, "host:bets host:free"),
        ("http://free.org/bets", ALLOW, None),
        ("http://other.org/" + "long/" * 20_000 + "pills", BLOCK, "path:pills"),
        ("http://chemist.org/pills", ALLOW, "path:pills"),
        ("", ALLOW, None),
        (None, ALLOW, None),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([v[:1] for v in expected_verdicts], "url string")
    )
    classified_df = classify_urls(
        pages_df, [ListRule(ALLOW, "chemist.org", "/")], rules_df
    )
    assert_rows_equal(
        classified_df.select("url", "verdict", "mined_rule"), expected_verdicts
    )
    assert_extra_columns_preserved(
        classified_df, dicts(classified_df), "verdict", "host"
    )


def test_frequent_long_url_does_not_stall_rule_mining(spark):
    long_url = "http://spam.org/" + "/".join(
        a + b for a in "abcdefgh" for b in "abcdefgh"
    )
    rows = (
        [(long_url, BLOCK)] * 30 + [("http://fine.org/", ALLOW)] * 60 + [(None, ALLOW)]
    )
    rules_df = mine_association_rules(spark.createDataFrame(rows, LABELLED_URLS_SCHEMA))
    assert Counter(row["verdict"] for row in dicts(rules_df)) == {BLOCK: 65, ALLOW: 1}


def test_mines_all_rules_when_urls_exceed_basket_size(spark):
    rng = random.Random(0)
    paths = [rng.sample("abcdefg", rng.randint(1, 5)) for _ in range(400)]
    verdicts = [
        BLOCK if ({"a", "b", "c"} <= set(path)) != (rng.random() < 0.05) else ALLOW
        for path in paths
    ]
    rows = [
        ("http:///" + "/".join(path), verdict) for path, verdict in zip(paths, verdicts)
    ]
    rules_df = mine_association_rules(
        spark.createDataFrame(rows, LABELLED_URLS_SCHEMA), 0.02, 0.8, basket_size=3
    )

    tokens = ([f"path:{segment}" for segment in path] for path in paths)
    expected = brute_force_rules(list(zip(tokens, verdicts)), 0.02, 0.8)
    assert max(len(antecedent) for antecedent, _, _ in expected) > 3
    assert_rows_equal(rules_df.select("needs", "verdict", "confidence"), expected)


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], LABELLED_URLS_SCHEMA)
    assert (
        classify_urls(empty_df, URL_RULES, mine_association_rules(empty_df)).count()
        == 0
    )


def test_query_applies_list_rules_without_python_udfs(corpus):
    verdicts_df = url_verdicts(corpus.spark, corpus.folder)
    assert "Python" not in get_physical_plan(verdicts_df)
    rows = dicts(verdicts_df.join(corpus.pages.select("page_id", "url"), "page_id"))
    assert len(rows) == corpus.pages.count()
    for row in rows:
        host, path = re.search(r"://([^/?#]*)([^?#]*)", row["url"]).groups()
        matching_rules = [
            r
            for r in URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        if rule := max(
            matching_rules, key=lambda r: len(r.host + r.path), default=None
        ):
            assert (row["rule"], row["verdict"]) == (
                rule.host + rule.path,
                rule.verdict,
            )
    assert {row["verdict"] for row in rows if row["rule"] is None} == {ALLOW, BLOCK}
