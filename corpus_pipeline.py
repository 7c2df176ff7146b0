"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read
back as the next stage's ``docs``, so losing an executor recomputes at most part of one stage. All
stages except the last preserve their input columns. See the underlying operators for how nulls,
empty texts, ties and duplicate rows are handled. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, length, struct, xxhash64

from adrank.llm.columns import WORD_PATTERN, count_matches, text_or_empty
from adrank.llm.corpus import Corpus
from adrank.llm.mixing import explode_copies
from adrank.llm.near_duplicates import drop_near_duplicates
from adrank.llm.packing import pack_pieces
from adrank.llm.pii.model import default_span_model
from adrank.llm.pii.redaction import redact
from adrank.llm.quality import keep_good_documents
from adrank.llm.queries import SEQUENCE_LENGTH, training_mix, training_pieces
from adrank.session import materialize
from adrank.sources.files import Location
from adrank.sources.tables import write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars`` if present."""
    redacted_df = redact(docs, default_span_model(spark))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that each source reaches its target weight."""
    nested_df = docs.select(struct("*").alias("document"), "doc_id", "source")
    mixed_df = training_mix(
        nested_df, size=count_matches(text_or_empty("document.text"), WORD_PATTERN)
    )
    return explode_copies(mixed_df).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a training sequence."""
    return pack_pieces(training_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    If ``output_dir`` is set, each stage is checkpointed to a subdirectory named after it, and an
    interrupted run resumes after the last completed stage. A checkpoint is reused only if its input
    files are unchanged, so a new corpus or a rerun stage invalidates all downstream stages.
    """
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        if not output_dir:
            docs = materialize(stage(spark, docs, sf_dir))
            continue
        stage_dir = Location(spark, output_dir) / name
        fingerprint_file = stage_dir / "_made_from"
        fingerprint = _table_fingerprint(docs)
        if not fingerprint_file.exists() or fingerprint_file.read_text() != fingerprint:
            write_table(stage(spark, docs, sf_dir), stage_dir.uri)
            fingerprint_file.write_text(fingerprint)
        docs = spark.read.parquet(stage_dir.uri)
    return docs


def _table_fingerprint(table: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the files that contain the table's rows."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hashes = table.select(xxhash64(*metadata_cols).alias("file")).distinct()
    return str(file_hashes.agg(bit_xor("file")).first()[0])
