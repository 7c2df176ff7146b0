"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and reads full tables. Where part of the result can be
expressed in SQL, an adjacent constant holds the reference query in DuckDB's dialect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_overlap,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
    transform,
)

from adrank.llm import (
    mixing,
    near_duplicates,
    packing,
    quality,
    sharding,
    token_counts,
    toxicity,
    url_filter,
    vector_search,
)
from adrank.llm.columns import WORD_PATTERN, count_matches, text_or_empty, record
from adrank.llm.corpus import Corpus, tokenizer_file
from adrank.llm.pii.candidates import BASE_KINDS, KINDS
from adrank.llm.pii.model import default_span_model
from adrank.llm.pii.redaction import find_personal_data
from adrank.llm.url_filter import ALLOW, BLOCK, ListRule
from adrank.operators.ordering import add_row_numbers
from adrank.session import materialize

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ListRule(ALLOW, "com", "/"),
    ListRule(BLOCK, "example.com", "/en/"),
    ListRule(ALLOW, "www.example.com", "/en/"),
    ListRule(BLOCK, "net", "/es/"),
    ListRule(BLOCK, "net", "/fr/"),
)


def interleaved_shards(
    spark: SparkSession, data_dir: str, shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and source mix across shards."""
    text_bytes = text_or_empty("text").cast("binary")
    digests = Corpus(spark, data_dir).documents.select(
        "doc_id",
        "source",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(digests, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII as ``kind:start:end``, with counts and a hash of ``certain`` spans."""
    with_spans = find_personal_data(
        Corpus(spark, data_dir).documents, default_span_model(spark)
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return with_spans.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    def format_with_sort_key(span: Column) -> Column:
        return record(
            kind=array_position(lit(list(KINDS)), span["kind"]),
            start=span["start"],
            text=concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return array_join(sort_array(transform(spans, format_with_sort_key))["text"], ",")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to rules mined from matched URLs."""
    pages = Corpus(spark, data_dir).pages.select("page_id", "url")
    mined_rules = url_filter.mine_association_rules(
        url_filter.apply_list_rules(pages, URL_RULES)
    )
    return url_filter.classify_urls(pages, URL_RULES, mined_rules).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and ``kept`` flag."""
    evaluated = quality.evaluate_quality(Corpus(spark, data_dir).documents)
    base_rule_names = lit([rule.name for rule in quality.BASE_RULES])
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


QUALITY_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
stop_words AS (SELECT unnest({sorted(quality.STOP_WORDS)}) AS word),
stops AS (
    SELECT doc_id, count(*) AS n FROM placed
    WHERE word IN (FROM stop_words UNION SELECT upper(word[1]) || word[2:] FROM stop_words)
    GROUP BY ALL),
phrases AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM placed),
repeated AS (
    FROM phrases WHERE len(phrase) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM repeated) GROUP BY ALL),
judged AS (
    SELECT doc_id, len(words) AS n_words, nullif(n_words, 0) AS per,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n, 0) AS n_repeat_words,
        concat_ws(',',
            if(n_words < 10, 'too_short', NULL),
            if(5 * n_repeat_words > n_words, 'repeated_phrases', NULL),
            if(word_chars / per NOT BETWEEN 2 AND 15, 'word_length', NULL),
            if(n_symbols / per > 0.2, 'symbols', NULL),
            if(len(regexp_extract_all(body, '!')) / per > 0.3, 'exclamations', NULL),
            if(n_words >= 100 AND coalesce(stops.n, 0) / per < 0.04, 'few_stop_words', NULL),
            if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
            if(n_words >= 50 AND n_words < 2 * len(lines), 'short_lines', NULL)) AS failed_rules
    FROM parts LEFT JOIN stops USING (doc_id) LEFT JOIN repeats USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 5 * n_repeat_words > n_words AS base_failed, failed_rules = '' AS kept,
    failed_rules
FROM judged
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its linked document count."""
    return near_duplicates.link_near_duplicates(Corpus(spark, data_dir).documents)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 4,096-token training sequences."""
    chunks = training_pieces(Corpus(spark, data_dir).documents, tokenizer_dir)
    return packing.pack_pieces(chunks.drop("ids"), SEQUENCE_LENGTH)


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of token ids, each with a checksum."""
    path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    chunks = packing.tokenize_pieces(
        documents, path, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels for testing."""
    corpus = Corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(corpus.documents, corpus.labels.filter(~held_out))
    return toxicity.score_toxicity(corpus.documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(col("evidence_ids").cast("array<string>"), ",").alias("evidence"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for every 100th embedding, excluding itself."""
    vectors = vector_search.quantize(Corpus(spark, data_dir).embeddings)
    return vector_search.top_k_search(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    word_count = count_matches(text_or_empty("text"), WORD_PATTERN).alias("size")
    doc_sizes = materialize(
        Corpus(spark, data_dir).documents.select("doc_id", "source", word_count)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return training_mix(doc_sizes, col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def training_mix(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Resample the corpus to 1.5 times its size, with at most two copies of each document.

    ``SOURCE_WEIGHTS`` are assigned round-robin to the sources, sorted by name with nulls last.
    """
    sources = documents.select("source").distinct().orderBy(asc_nulls_last("source"))
    weight_index = ((col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weights = add_row_numbers(sources, "place").withColumn(
        "weight", lit(list(SOURCE_WEIGHTS))[weight_index]
    )
    return mixing.mix_sources(
        documents, weights, total_share=1.5, max_copies=2, size=size
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens using a 32,000-token vocabulary."""
    path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    vocab = token_counts.WordPieces.from_sentencepiece(path)
    with_counts = token_counts.count_tokens(Corpus(spark, data_dir).documents, vocab)
    return with_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")
