"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import bool_and, col, when

from adrank.llm.pii.candidates import CANDIDATE_GENERATORS
from adrank.llm.pii.examples import generate_synthetic_examples
from adrank.llm.pii.model import default_span_model
from adrank.llm.pii.redaction import find_personal_data, redact
from adrank.llm.queries import personal_data_spans
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    dicts,
    documents,
    get_physical_plan,
)


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return 16 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def span_offsets(spans):
    return sorted((span["kind"], span["start"], span["end"]) for span in spans)


@pytest.fixture
def model(spark):
    return default_span_model(spark)


def test_certain_spans_match_reference_patterns(spark, model):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "256",
        "00",
        *"@.-_+ 1a😀\n(",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    texts += [
        "7" * 3_000,
        "1 " * 50_000,
        "a@" + "b." * 20_000,
        "é a@b.org 10.0.0.1 x " * 700,
    ]
    rows = dicts(
        find_personal_data(
            documents(spark, list(enumerate(texts))).repartition(4), model
        )
    )
    for row in rows:
        assert span_offsets(s for s in row["spans"] if s["certain"]) == sorted(
            reference_spans(row["text"])
        )


def test_model_precision_and_recall_on_held_out_data(spark, model):
    holdout_df = generate_synthetic_examples(spark, 1_500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = dicts(find_personal_data(holdout_df, model))
    predicted = {
        (i, *span) for i, row in enumerate(rows) for span in span_offsets(row["spans"])
    }
    expected = {
        (i, *span) for i, row in enumerate(rows) for span in span_offsets(row["truth"])
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_redaction_uses_context_and_merges_overlapping_spans(spark, model):
    cases = {
        "call 5550100199 today": "call [PHONE] today",
        "order 5550100199 today": None,
        "😀 jo@example.org, or jo [at] example [dot] org.": "😀 [EMAIL], or [EMAIL].",
        "both 4111111111111111 4012888888881881 fail": "both [CARD] [CARD] fail",
        'token = "0123abcd4567ef890123abcd4567ef890123abcd" set': 'token = "[SECRET]" set',
        "commit 0123abcd4567ef890123abcd4567ef890123abcd was": None,
        "ssn 000-12-3456 on 2024-11-20": "ssn [NATIONAL_ID] on 2024-11-20",
        "root@10.0.0.1 and +1 555 010 0199@example.org!": "[EMAIL] and [PHONE]!",
        "Version 2.0 of 1999, at 12:30:45, for 1 250 000 people": None,
    }
    rows = dicts(redact(documents(spark, list(enumerate(cases))), model))
    assert [row["text"] for row in rows] == [
        after or before for before, after in cases.items()
    ]


def test_prefilter_hints_have_no_false_negatives(spark):
    at_variants = (" at ", " @ ", "[at]", "(at)", " [at] ", " (at) ")
    dot_variants = (".", " dot ", "[dot]", "(dot)", " [dot] ", " (dot) ")
    obfuscated = [
        (f"jane{at}example{dot}org",) for at, dot in product(at_variants, dot_variants)
    ]
    texts_df = spark.createDataFrame(
        [*obfuscated, ("a@b.c",), ("+1 555 010 0199",)], "text string"
    )
    texts_df = texts_df.union(generate_synthetic_examples(spark).select("text"))
    text = col("text")
    hint_checks = (
        bool_and(when(text.rlike(g.pattern), text.rlike(g.hint)))
        for g in CANDIDATE_GENERATORS
    )
    assert list(texts_df.agg(*hint_checks).first()) == [True] * len(
        CANDIDATE_GENERATORS
    )


def test_redacts_obfuscated_emails_but_not_prose(spark, model):
    cases = {
        "email: jane at example.com": "email: [EMAIL]",
        "contact jane at example [dot] com": "contact [EMAIL]",
        "jane at example(dot)org": "[EMAIL]",
        "ask jane at example[dot]org today": "ask [EMAIL] today",
        "contact me at jane.doe@example.com": "contact me at [EMAIL]",
        "contact me at jane.doe at example.com": "contact me at [EMAIL]",
        "email us at jane.doe [at] example [dot] com": "email us at [EMAIL]",
        "we met at noon and looked at the report": None,
        "the manual is available at example.com today": None,
        "they stayed at home.Then it rained": None,
    }
    rows = dicts(redact(documents(spark, list(enumerate(cases))), model))
    assert [row["text"] for row in rows] == [
        after or before for before, after in cases.items()
    ]


def test_no_false_positives_on_pii_lookalikes(spark, model):
    values = """
        4111111111111112|4111 1111 1111 1112|1234-5678-9012-3456|300.400.500.600|999.1.2.3|v10.20.30
        1.2.3|3.14159265|0.0001234567|12345678|1700000000|1700000000000|+12|+1 234|1990-1995
        $1,250,000|see us at home.Then
        2024-11-20 10:30:00|20.11.2024|05/11/2024|ISBN 978-3-16-148410-0|pp. 1203-1219|10 20 30 40
        123e4567-e89b-12d3-a456-426614174000|Note: something|size=1024x768|@someone
        https://example.org/news/2024/1234567890|release_candidate_2_final|ratio 16:9|std::vector
    """
    texts = [f"and then {value.strip()} of the" for value in re.split(r"[|\n]", values)]
    rows = dicts(find_personal_data(documents(spark, list(enumerate(texts))), model))
    assert [row["text"] for row in rows if row["spans"]] == []


def test_redaction_offsets_handle_multibyte_and_invalid_utf8(spark, model):
    # The texts are synthetic, and the first two are deliberately invalid UTF-8.
    cases = {
        b"\xe2 to ann@example.org now": "\ufffd to [EMAIL] now",
        b"\xf0 \xf0 to ann@example.org": "\ufffd \ufffd to [EMAIL]",
        "\ufeff😀 ann@example.org\ufeffé 10.0.0.1".encode(): "\ufeff😀 [EMAIL]\ufeffé [IP]",
        ("ann@example.org" + " é" * 60 + " ").encode()
        * 9_000: f"[EMAIL]{' é' * 60} "
        * 9_000,
    }
    raw_df = spark.createDataFrame(list(cases.items()), "text binary, expected string")
    rows = dicts(
        redact(raw_df.withColumn("text", raw_df["text"].cast("string")), model)
    )
    assert [row["text"] == row["expected"] for row in rows] == [True] * len(cases)


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents, model):
    result = find_personal_data(odd_documents, model)
    rows = dicts(result)
    assert [row["spans"] for row in rows] == [[]] * odd_documents.count()
    assert_extra_columns_preserved(result, rows, "spans")
    assert dicts(redact(odd_documents, model)) == dicts(odd_documents)
    assert not dicts(redact(no_documents, model))


def test_query_hashes_certain_spans_without_shuffle_or_python_udf(corpus):
    result = personal_data_spans(corpus.spark, corpus.folder)
    assert not any(node in get_physical_plan(result) for node in ("Exchange", "Python"))
    texts = {row["doc_id"]: row["text"] for row in dicts(corpus.documents)}
    rows = dicts(result)
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        expected = ["{}:{}:{}".format(*span) for span in reference_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == ",".join(expected).count(kind)
            for kind in REFERENCE_PATTERNS
        )
        assert set(expected) <= set(row["spans"].split(","))
        assert re.search("[0-9]{2}|AKIA", text) or not row["spans"]
