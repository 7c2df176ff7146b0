"""Column expressions for IDs, which are opaque strings compared by exact match."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, regexp_replace, translate, trim

from adrank.models import PLACEHOLDER


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null, preserving whitespace-only strings."""
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Check whether a string is null or empty."""
    return text.isNull() | (text == "")


def normalize_id(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters in an ID to detect mistyped variants."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def strip_leading_zeros(text: Column) -> Column:
    """Strip leading zeros from an all-digit ID, as a spreadsheet would (007 becomes 7)."""
    return regexp_replace(text, r"\A(?=\d++\z)0+(?=\d)", "")


def is_placeholder() -> Column:
    """Check whether a ranking row is the placeholder for an empty list."""
    return col("product_id") == PLACEHOLDER
