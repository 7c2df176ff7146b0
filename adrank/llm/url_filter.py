"""URL classification by allowlist and blocklist, then by association rules mined from labels."""

import string
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from adrank.llm.columns import (
    extract_matches,
    text_or_empty,
    record,
    unwrap_rows,
    with_struct_fields,
    wrap_rows,
)
from adrank.operators.skew import lookup_join, salted_join
from adrank.session import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"


class ListRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def apply_list_rules(pages: DataFrame, rules: Sequence[ListRule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the longest matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. Rule and verdict are null if no rule matches. Ties in length go to the earlier rule.

    Rows are evaluated independently, so duplicates are kept and empty input gives empty output.
    Other columns pass through, unless an output column of the same name overwrites them.
    """
    host, path = col("host"), col("path")
    matches = (
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            record(rule=lit(rule.host + rule.path), verdict=lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    longest_match = coalesce(
        *matches, lit(None).cast("struct<rule:string,verdict:string>")
    )
    parts = _url_parts()
    return with_struct_fields(
        with_struct_fields(pages, record(host=parts["host"], path=parts["path"])),
        longest_match,
    )


def mine_association_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    basket_size: int = 10,
) -> DataFrame:
    """Mine URL token sets that predict a ``verdict``, using FP-growth over ``(url, verdict)``.

    Returns ``needs`` (the antecedent tokens), ``verdict``, ``confidence``, ``support`` and
    ``anchor`` (the rarest token). A rule is pruned if dropping a token loses no confidence.

    FP-growth enumerates every subset of a frequent basket, so one long, often repeated URL could
    stall it. It therefore only mines URLs with up to ``basket_size`` frequent tokens, and rules
    supported by longer URLs are grown one token at a time. No rule is lost: the result is the same
    for any ``basket_size``.

    Rows with a null verdict are ignored, and duplicate rows are each counted. With no labelled
    rows, the result is empty. Other columns are not read.
    """
    valid_urls = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
    example_id = monotonically_increasing_id().alias("example")
    examples = materialize(
        valid_urls.select(example_id, col("verdict").alias("label"), _url_tokens())
    )
    num_examples = examples.count()

    items = examples.select("example", "label", explode_outer("tokens").alias("token"))
    token_counts = items.groupBy("token").agg(count("token").alias("urls"))
    frequent_tokens = materialize(
        token_counts.filter(col("urls") >= min_support * num_examples)
    )
    basket_items = collect_list(when(isnotnull("urls"), struct("urls", "token")))
    baskets = materialize(
        lookup_join(items, frequent_tokens, ["token"], "left")
        .groupBy("example", "label")
        .agg(sort_array(basket_items)["token"].alias("tokens"))
    )

    num_partitions = int(
        labelled_urls.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fp_growth = FPGrowth(
        minSupport=min_support,
        minConfidence=min_confidence,
        numPartitions=num_partitions,
    )
    is_long = size("tokens") > basket_size
    basket = array_append(when(is_long, array()).otherwise(col("tokens")), col("label"))
    associations = fp_growth.fit(baskets.select(basket.alias("items"))).associationRules

    basket_counts = baskets.groupBy("tokens", "label").count()
    mined_rules = _with_support_counts(
        basket_counts, _index_by_rarest_token(associations, frequent_tokens)
    )
    grown_rules = _grow_rules(
        basket_counts, basket_counts.filter(is_long), min_support * num_examples
    )
    rules = materialize(
        reduce(DataFrame.unionByName, grown_rules, mined_rules)
        .selectExpr(
            "sort_array(needs) AS needs",
            "verdict",
            "anchor",
            "agreeing / (agreeing + contrary) AS confidence",
            f"agreeing / {num_examples} AS support",
        )
        .filter(col("confidence") >= min_confidence)
        .distinct()
    )
    return materialize(_drop_redundant_rules(rules))


def classify_urls(
    pages: DataFrame, list_rules: Sequence[ListRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify URLs with ``apply_list_rules``, falling back to mined rules if none matches.

    Also adds the best matching ``mined_rule`` and its ``confidence``. Rules are ranked by highest
    confidence, then highest support, then block over allow, then name descending. They are looked
    up by anchor, once per distinct token set. Unmatched URLs, including nulls, are allowed.
    """
    tokenized = wrap_rows(apply_list_rules(pages, list_rules), tokens=_url_tokens())
    rule_name = array_join("needs", " ").alias("name")
    matches = materialize(
        _match_rules(tokenized.select("tokens").distinct(), mined_rules)
        .groupBy("tokens")
        .agg(F.max(struct("confidence", "support", "verdict", rule_name)).alias("best"))
    )
    joined = salted_join(tokenized, matches, ["tokens"], "row.url", "left")
    output_columns = {
        "verdict": coalesce("row.verdict", "best.verdict", lit(ALLOW)),
        "mined_rule": col("best.name"),
        "confidence": col("best.confidence"),
    }
    return unwrap_rows(joined.withColumns(output_columns), *output_columns)


def _url_parts() -> dict[str, Column]:
    host, path, query = (
        regexp_extract(text_or_empty("url"), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return {"host": host, "path": path, "query": query}


def _url_tokens() -> Column:
    """Tokenize the URL into distinct letter sequences, each prefixed with its URL part."""

    def tokenize_part(name: str, part: Column) -> Column:
        words = extract_matches(lower(part), r"\p{L}+")
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    tokens = concat(*(tokenize_part(name, part) for name, part in _url_parts().items()))
    return sort_array(array_distinct(tokens)).alias("tokens")


def _index_by_rarest_token(
    associations: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Build an inverted index, keyed by rarest token, of rules whose consequent is a verdict."""
    postings = associations.selectExpr(
        "sort_array(antecedent) AS needs",
        "consequent[0] AS verdict",
        "explode(antecedent) AS token",
    )
    return materialize(
        lookup_join(
            postings.filter(col("verdict").isin(ALLOW, BLOCK)),
            frequent_tokens,
            ["token"],
        )
        .groupBy("needs", "verdict")
        .agg(F.min(struct("urls", "token"))["token"].alias("anchor"))
    )


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    probes = token_sets.withColumn("anchor", explode("tokens"))
    return lookup_join(probes, rules, ["anchor"]).filter(
        "size(array_except(needs, tokens)) = 0"
    )


def _with_support_counts(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each rule's matching URLs with the same (``agreeing``) or other (``contrary``) label."""
    support_count = F.sum(
        when(col("label") == col("verdict"), col("count")).otherwise(0)
    )
    return (
        _match_rules(baskets, rules)
        .groupBy(*rules.columns)
        .agg(
            support_count.alias("agreeing"),
            (F.sum("count") - support_count).alias("contrary"),
        )
    )


def _grow_rules(
    baskets: DataFrame, long_baskets: DataFrame, min_count: float
) -> Iterator[DataFrame]:
    """Yield rules supported by a long basket and at least ``min_count`` URLs, shortest first.

    Tokens are added in basket order, rarest first. A token that excludes no counterexample makes
    the rule and all its extensions redundant, so a basket's subsets are never fully enumerated.
    """
    remaining_tokens = (
        "slice(tokens, array_position(tokens, element_at(needs, -1)) + 1, size(tokens))"
    )
    candidates = long_baskets.selectExpr(
        "label AS verdict", "explode(tokens) AS anchor"
    ).selectExpr(
        "array(anchor) AS needs", "verdict", "anchor", "bigint(NULL) AS before"
    )
    while not candidates.isEmpty():
        rules = materialize(
            _with_support_counts(baskets, materialize(candidates.distinct()))
            .filter(
                (col("agreeing") >= min_count)
                & ~col("contrary").eqNullSafe(col("before"))
            )
            .drop("before")
        )
        yield rules
        candidates = (
            _match_rules(long_baskets, rules.filter("contrary > 0"))
            .filter("label = verdict")
            .withColumn("token", explode(expr(remaining_tokens)))
            .selectExpr(
                "array_append(needs, token) AS needs",
                "verdict",
                "anchor",
                "contrary AS before",
            )
        )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    subsets = rules.withColumn("dropped", explode("needs")).withColumn(
        "fewer", expr("array_remove(needs, dropped)")
    )
    simpler_rules = rules.selectExpr(
        "needs AS fewer", "verdict", "confidence AS simpler"
    )
    redundant = subsets.join(simpler_rules, ["fewer", "verdict"]).filter(
        "simpler >= confidence"
    )
    return rules.join(redundant, ["needs", "verdict"], "left_anti")
