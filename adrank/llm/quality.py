"""Threshold-based text quality heuristics, compiled into a single projection."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from adrank.llm.columns import (
    WORD_PATTERN,
    bind,
    count_matches,
    extract_matches,
    text_or_empty,
    record,
    with_struct_fields,
)

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not or
    der die und den von zu das mit sich des auf für ist im nicht dem ein eine als
    de la le et les en un du une que pour est par qui dans avec sur pas au
    el y los se del las por con no su una para es al lo
    """.split())

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_exclamations",
    "n_stop_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRule:
    """Bounds on one of the ``QUALITY_METRICS``, or on its ratio to the ``per`` metric.

    Ratios are noisy in short texts, so texts with fewer than ``from_words`` words always pass.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")
    from_words: int = 0

    def broken_by(self, metrics: Column) -> Column:
        value = metrics[self.measure]
        if self.per:
            value = try_divide(value, metrics[self.per])
        applies = metrics["n_words"] >= self.from_words
        return applies & ~value.between(self.at_least, self.at_most)


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=15),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.2),
    QualityRule("exclamations", "n_exclamations", per="n_words", at_most=0.3),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", at_least=0.04, from_words=100
    ),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", at_least=2, from_words=50),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``QUALITY_METRICS``, ``failed_rules`` and ``kept`` columns for each full text.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted.
    ``n_dup_lines`` counts duplicates of earlier lines. ``n_repeat_words`` counts words covered by a
    5-gram that occurs more than once in the text. Stop words match in lowercase or capitalized form.

    Null text is treated as empty, and a ratio with a zero denominator never fails a rule. Bounds are
    inclusive. Rows are processed independently, so duplicates are preserved and empty input gives
    empty output. Other columns pass through; any that share an output column's name are overwritten.
    """

    def apply_rules(metrics: Column) -> Column:
        violations = (when(rule.broken_by(metrics), rule.name) for rule in rules)
        failed = array_compact(array(*violations).cast("array<string>"))
        counts = {name: metrics[name].cast("long") for name in QUALITY_METRICS}
        return record(**counts, failed_rules=failed, kept=size(failed) == 0)

    return with_struct_fields(
        documents,
        bind(_compute_metrics(text_or_empty("text"), stop_words), apply_rules),
    )


def keep_good_documents(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the documents that pass every rule, with their original columns unchanged."""
    evaluated = evaluate_quality(
        documents.select(struct("*").alias("document"), "text"), rules
    )
    return evaluated.filter("kept").select("document.*")


def _compute_metrics(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_metrics(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        return record(
            n_words=size(words),
            word_chars=length(concat_ws("", words)),
            n_symbols=count_matches(text, "[#*$%&|<>]"),
            n_exclamations=octet_length(text) - octet_length(replace(text, lit("!"))),
            n_stop_words=size(F.filter(words, lambda word: word.isin(stop_word_forms))),
            n_lines=size(lines),
            n_dup_lines=size(lines) - size(array_distinct(lines)),
            n_repeat_words=_count_repeated_words(words),
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        record(words=extract_matches(text, WORD_PATTERN), lines=lines), build_metrics
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have none, so n-grams are only sorted when a hash-based check finds duplicates.
    """

    def count_covered(ngrams: Column) -> Column:
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        sorted_ngrams = sort_array(
            transform(ngrams, lambda ngram, start: record(text=ngram, at=start))
        )
        return when(all_distinct, 0).otherwise(
            bind(bind(sorted_ngrams, _repeated_window_starts), _count_covered_words)
        )

    ngrams = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW),
        lambda start: concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW))),
    )
    return when(size(words) > REPEAT_WINDOW, bind(ngrams, count_covered)).otherwise(0)


def _repeated_window_starts(placed: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        prev_text, next_text = (get(placed, i + offset)["text"] for offset in (-1, 1))
        return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

    return sort_array(F.filter(placed, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    ngram_size = lit(REPEAT_WINDOW)
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), ngram_size)
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)
