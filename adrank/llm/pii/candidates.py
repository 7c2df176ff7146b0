"""High-recall candidate span generators, and the features used to classify the candidates.

Unbounded patterns are possessive and anchored to the start of a run, so matching takes linear time
and constant stack space regardless of the length of a run of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    lit,
    lower,
    regexp_replace,
    reverse,
    size,
    split,
    substring,
    transform,
    when,
)

from adrank.llm.columns import (
    bind,
    count_matches,
    extract_matches,
    text_or_empty,
    record,
    prefix_scan,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

# Keywords that typically precede each kind of PII. Those under None precede non-PII values.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "tax id"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("password", "passwd", "pwd", "secret", "token", "key", "bearer"),
    None: (
        "order",
        "invoice",
        "isbn",
        "version",
        "commit",
        "sha",
        "total",
        "date",
        "item",
        "ref",
    ),
}

_CONTEXT_CHARS = 24
_DIGIT_PATTERN = "[0-9]"
_LOCAL_PART_PATTERN = r"[\w.%+-]++"
_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column, min_digits: int) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(reverse(extract_matches(value, _DIGIT_PATTERN)), luhn_term)
    total = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return F.length(_extract_digits(value)).between(min_digits, 19) & (total % 10 == 0)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from matches of ``pattern``, using ``hint`` as a cheap prefilter.

    ``hint`` must match every text that ``pattern`` matches, or candidates are missed. If a ``proof``
    validator is set, only matches that pass it are emitted, and they are marked ``certain``.
    """

    kind: str
    hint: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        _DIGIT_PATTERN,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: forall(
            split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    CandidateGenerator(
        "card",
        _DIGIT_PATTERN,
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: _passes_luhn(value, 16),
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        r"(?<![0-9])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        r"(?<![0-9])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator("card", _DIGIT_PATTERN, r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    CandidateGenerator(
        "card",
        _DIGIT_PATTERN,
        r"(?<![0-9])[0-9]{4}([ -])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?\b",
    ),
    CandidateGenerator(
        "national_id", _DIGIT_PATTERN, r"(?<!\w)[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b"
    ),
    CandidateGenerator(
        "iban",
        _DIGIT_PATTERN,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "secret", _DIGIT_PATTERN, r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{16,}+"
    ),
    CandidateGenerator(
        "ip", "[=:]", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator("secret", "[=:]", r"""(?<=[=:] ?["']?)[^\s"'=:]{6,}+"""),
    CandidateGenerator("secret", "AKIA", r"AKIA[A-Z0-9]{16}"),
    CandidateGenerator(
        "email",
        r"[\[( ](?:at[\]) ]|@ )",
        # Don't treat "at" as an obfuscated "@" before a full address, e.g. "me at jo.doe@example.org".
        rf"(?<![\w.%+-]){_LOCAL_PART_PATTERN}(?! at {_LOCAL_PART_PATTERN}(?:@|{_AT_PATTERN})[\w-]++{_DOT_PATTERN}[A-Za-z])"
        rf"{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++",
    ),
)


@cache
def candidate_spans() -> Column:
    """Return all candidates in ``text`` as ``(start, end, kind, certain, features)`` structs.

    Offsets are in code points.
    """
    text, span_arrays = text_or_empty("text"), []
    for prefilter, generators in groupby(
        CANDIDATE_GENERATORS, lambda generator: generator.hint
    ):
        spans = concat(*(_extract_spans(generator, text) for generator in generators))
        span_arrays.append(when(text.rlike(prefilter), spans).otherwise(array()))

    def add_features(span: Column) -> Column:
        return span.withField("features", _span_features(span)).dropFields(
            "value", "before", "after"
        )

    return transform(concat(*span_arrays), add_features)


def _extract_spans(generator: CandidateGenerator, text: Column) -> Column:
    """Extract a generator's matches with their offsets and surrounding context.

    Spark does not expose match offsets, so they are computed from cumulative match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(value: Column, i: Column, ends: Column) -> Column:
            return record(
                start=ends[i + 1] - F.length(value),
                end=ends[i + 1],
                kind=lit(generator.kind),
                certain=lit(generator.proof is not None),
                value=value,
                before=substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS),
                after=substring(gaps[i + 1], 1, _CONTEXT_CHARS),
            )

        lengths = transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return bind(
            prefix_scan(lengths, lambda end, length: end + length),
            lambda ends: transform(
                matches, lambda value, i: build_span(value, i, ends)
            ),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = bind(
            split(text, generator.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        if generator.proof:
            spans = F.filter(spans, lambda span: generator.proof(span["value"]))
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(extract_matches(text, generator.pattern), matches_to_spans)


def _span_features(span: Column) -> Column:
    value = span["value"]
    before = lower(span["before"])
    after = span["after"]

    def has_context_keyword(kind: str | None) -> Column:
        keywords = "|".join(CONTEXT_KEYWORDS[kind])
        return before.rlike(
            rf"(?<![a-z])(?:{keywords})(?: is| number| me at)?\W{{1,5}}$"
        )

    kind_flags = [span["kind"] == kind for kind in KINDS]
    shape_features = [
        F.length(value),
        *(
            count_matches(value, pattern)
            for pattern in (_DIGIT_PATTERN, "[a-z]", "[A-Z]", "[0-9]+", r"\.", "[/:]")
        ),
        _passes_luhn(value, 13),
        value.rlike("^[0(]"),
        value.rlike("^[3-6]"),
        value.rlike(r"^[0-9]+\.[0-9]+$"),
        value.rlike("^[0-9a-fA-F-]+$"),
        value.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{2,3}[ .-][0-9]{4}$"),
        value.rlike(r"^(?:19|20)[0-9]{2}\b|\b(?:19|20)[0-9]{2}$"),
        value.rlike(r"[\[(](?:at|dot)[\])]| dot | @ "),
        value.rlike("^(?:AKIA|ghp_|sk-|xox[bp]-)"),
    ]
    context_features = [
        coalesce(
            *(
                when(is_kind, has_context_keyword(kind))
                for is_kind, kind in zip(kind_flags, KINDS)
            )
        ),
        has_context_keyword(None),
        before.rlike(r"""[=:] ?["']?$"""),
        before.rlike(r"[\w/$€£#+.-]$"),
        after.rlike(r"^(?:[\w/]|[.,-][0-9])"),
    ]
    return array(
        *(
            feature.cast("double")
            for feature in (*kind_flags, *shape_features, *context_features)
        )
    )
