"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row record group fraction slice position shard Slot size target copies key length offset "
    "origin node spans candidates document kept n_words score vote tokens verdict host vector rank"
).split()

_SYLLABLES = "ka lo mi ren tas vu ber nod shi pa gle tor".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate lines of random pseudo-words and stop words, determined by ``seed``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return "".join(
        generate_word() + ("\n" if i % 15 == 14 else " ") for i in range(num_words)
    ).strip()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples.

    ``lang`` and ``n_chars`` are null when the text is null.
    """
    records = []
    for doc_id, text, *source in rows:
        metadata = {} if text is None else {"lang": "en", "n_chars": len(text)}
        records.append(
            {"doc_id": doc_id, "text": text, "source": (*source, "web")[0], **metadata}
        )
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, and duplicate texts and rows."""
    return [
        (1, generate_text(1), "web"),
        (2, generate_text(1), "books"),
        (3, None, "web"),
        (4, "", None),
        (5, " \t\r\n ", None),
        (6, generate_text(6, 30_000), "books"),
        (7, "x" * 20_000, "web"),
        (8, generate_text(8), "Web"),
        (8, generate_text(8), "Web"),
        (None, generate_text(9), "web"),
        (10, "Ünï\u00a0cödé e\u0301 😀 漢字 it's <|endoftext|> ΟΔΟΣ\x0bend\x1c!", "ä"),
        (-11, generate_text(11), ""),
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus one that needs quoting."""
    extra_cols = [
        name for name in (*CONFLICTING_COLUMNS, "a.b c") if name not in rows.columns
    ]
    return rows.select("*", *(lit("mine").alias(name) for name in extra_cols))


def assert_extra_columns_preserved(
    result: DataFrame, rows: list[dict], *replaced_cols: str
) -> None:
    """Assert that columns from ``with_conflicting_columns`` are intact, except ``replaced_cols``."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    preserved_cols = [
        name
        for name in (*CONFLICTING_COLUMNS, "a.b c")
        if name.lower() not in replaced_cols
    ]
    assert all(row[name] == "mine" for row in rows for name in preserved_cols)


def dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
