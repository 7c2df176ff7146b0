"""Tests for lossless CSV round trips and column resolution by name."""

from datetime import date, datetime
from itertools import product

import pytest
from adrank.operators.events import filter_run_date
from adrank.schemas import PRODUCT_VIEWS_SCHEMA
from adrank.sources.csv_files import cast_to_schema, csv_writer, read_csv
from tests.comparing import assert_rows_equal


def test_round_trip_preserves_special_characters_and_microseconds(
    spark, given, tmp_path
):
    alphabet = [
        "",
        "a",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        "#",
        "\t",
        "\0",
        "\ufeff",
        "\U0001f9e6",
    ]
    texts = {"".join(chars) for chars in product(alphabet, repeat=3)} - {""}
    rows = [
        (text, text, text, datetime(2024, 11, 20, 1, 2, 3, 456789)) for text in texts
    ]
    rows += [(None, None, None, None), ("007", "NA", "x" * 100_000, None)]
    csv_writer(given(product_views=rows).product_views).save(str(tmp_path / "log"))
    assert_rows_equal(
        cast_to_schema(
            read_csv(spark, str(tmp_path / "log"), []), PRODUCT_VIEWS_SCHEMA
        ),
        rows,
    )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "list.csv").write_text("Advertiser\na\n")
    with pytest.raises(ValueError, match="advertiser_id"):
        read_csv(spark, str(tmp_path), ["advertiser_id"])


def test_mismatched_headers_raise_instead_of_swapping_columns(spark, tmp_path):
    (tmp_path / "one.csv").write_text("advertiser_id,product_id\na,p\n")
    (tmp_path / "two.csv").write_text("product_id,advertiser_id\np,a\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), ["advertiser_id", "product_id"]).collect()
