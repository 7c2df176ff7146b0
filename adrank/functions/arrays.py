"""Array helpers: large literals and aggregates that collect rows into ordered arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    when,
)


def json_literal(values: list, data_type: str) -> Column:
    """Build an array literal of any size via JSON, avoiding ``F.lit``'s JVM call per element."""
    return from_json(lit(json.dumps(values)), data_type)


def score_desc_sort_key(score: Column) -> list[Column]:
    """Return an ascending sort key: highest score first, nulls last, ties by lowest product ID."""
    return [score.isNull(), -score, col("product_id")]


def collect_ordered(
    value: Column, key: Sequence[Column], where: Column | None = None
) -> Column:
    """Collect a group's values in ascending ``key`` order; empty (not null) if no rows match."""
    entry = struct(
        *(key_col.alias(f"key{i}") for i, key_col in enumerate(key)),
        value.alias("value"),
    )
    entries = collect_list(entry if where is None else when(where, entry))
    return sort_array(entries).getField("value")


def collect_products(score: Column) -> Column:
    """Collect a group's product IDs in descending score order."""
    return collect_ordered(col("product_id"), score_desc_sort_key(score))


def nest_records(
    columns: Sequence[str], key: Sequence[Column], where: Column | None = None
) -> Column:
    """Collect a group's ``columns`` into an array of structs sorted by ``key``."""
    return collect_ordered(struct(*columns), key, where)
