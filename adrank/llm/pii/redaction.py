"""PII span detection and redaction. Both are projections and require no shuffle."""

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    element_at,
    encode,
    expr,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
)

from adrank.llm.columns import (
    bind,
    text_or_empty,
    record,
    prefix_scan,
    unwrap_rows,
    wrap_rows,
)
from adrank.llm.pii.candidates import candidate_spans
from adrank.llm.pii.model import SpanModel

# Bytes per code point in UTF-32.
_BYTES_PER_CHAR = 4


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Scan each full text and add ``spans`` of ``(kind, start, end, certain, score)``.

    Spans are sorted by start. Offsets are in code points and ``end`` is exclusive. Spans marked
    ``certain`` are always kept: email addresses, IPv4 addresses, card numbers that pass the Luhn
    check, and international phone numbers. Any other candidate is kept if its score meets the
    threshold for its kind and it is not nested in another accepted span. Among candidates with
    identical offsets, the highest-scoring one is kept.

    Null or empty text yields no spans. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output. Other columns pass through; an existing ``spans`` column is
    overwritten.
    """
    thresholds = create_map(
        *(lit(x) for entry in model.thresholds.items() for x in entry)
    )
    scored = expr(f"""transform(candidates, span -> struct(
            span.kind, span.start, span.end, span.certain,
            if(span.certain, 1D, {model.score_sql}) AS score))""")
    accepted = F.filter(
        scored, lambda s: s["certain"] | (s["score"] >= thresholds[s["kind"]])
    )
    with_candidates = wrap_rows(documents, candidates=candidate_spans())
    return unwrap_rows(
        with_candidates.withColumn("spans", _drop_nested_spans(accepted)), "spans"
    )


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null. In
    redacted texts, invalid UTF-8 bytes become U+FFFD. All other columns are unchanged.
    """
    with_spans = find_personal_data(
        documents.select(struct("*").alias("document"), "text"), model
    )
    redacted_text = bind(col("spans"), _mask_spans)
    return with_spans.select(
        col("document").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(spans["end"], lambda max_end, end: greatest(max_end, end))


def _drop_nested_spans(spans: Column) -> Column:
    def add_sort_key(s: Column) -> Column:
        return record(a=s["start"], b=-s["end"], c=~s["certain"], d=-s["score"], span=s)

    def drop_nested(sorted_spans: Column) -> Column:
        return bind(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: s["certain"] | (s["end"] > max_ends[i])
            ),
        )

    return bind(sort_array(transform(spans, add_sort_key))["span"], drop_nested)


def _mask_spans(spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders.

    The text between spans is sliced from a fixed-width UTF-32 copy, because each UTF-8 slice would
    require a scan from the start of the string.
    """

    def build_masked_text(inputs: Column) -> Column:
        utf32_text = inputs["wide"]
        max_ends = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            gap = substr(
                utf32_text, start * _BYTES_PER_CHAR + 1, (end - start) * _BYTES_PER_CHAR
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), gap), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            gap = slice_text(max_ends[i], span["start"])
            return when(span["start"] >= max_ends[i], concat(gap, placeholder))

        tail = slice_text(
            element_at(max_ends, -1), (length(utf32_text) / _BYTES_PER_CHAR).cast("int")
        )
        return concat(concat_ws("", transform(spans, build_segment)), tail)

    inputs = record(
        wide=encode(text_or_empty("text"), "UTF-32"), reach=_running_max_end(spans)
    )
    return when(size(spans) == 0, col("text")).otherwise(
        bind(inputs, build_masked_text)
    )
