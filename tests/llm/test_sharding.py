import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr

from adrank.llm.numbering import seeded_fraction
from adrank.llm.queries import interleaved_shards
from adrank.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import assert_extra_columns_preserved, dicts, edge_case_rows


def make_skewed_df(spark, num_rows=3001):
    source = expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 0 THEN string(id % 7) END"
    )
    return spark.range(num_rows).select(
        col("id").alias("doc_id"), source.alias("source")
    )


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == s)
        for s in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_shards_follow_fractional_rank_order_and_preserve_source_distribution(
    spark, no_broadcast
):
    df = (
        make_skewed_df(spark)
        .withColumn("draw", seeded_fraction(3, "doc_id"))
        .repartition(5)
    )
    rows = dicts(assign_shards(df, 8, seed=3))
    assert_balanced_and_contiguous(rows, 8)

    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["draw"]):
        rows_by_source[row["source"]].append(row)
    expected = sorted(
        ((rank + 0.5) / len(source_rows), row["draw"], row["shard"], row["slot"])
        for source_rows in rows_by_source.values()
        for rank, row in enumerate(source_rows)
    )
    assert [entry[2:] for entry in expected] == sorted(
        (row["shard"], row["slot"]) for row in rows
    )
    counts = Counter((row["source"], row["shard"]) for row in rows)
    assert all(
        abs(counts[s, shard] - len(rows_by_source[s]) / 8) < 3
        for s in rows_by_source
        for shard in range(8)
    )


def test_assigns_unique_slots_to_edge_case_rows(odd_documents):
    result_df = assign_shards(odd_documents, 5)
    rows = dicts(result_df)
    assert len(rows) == len(edge_case_rows())
    assert_balanced_and_contiguous(rows, 5)
    assert_extra_columns_preserved(result_df, rows, "shard", "slot")


def test_handles_fewer_rows_than_shards_and_empty_input(spark, no_documents):
    assert_balanced_and_contiguous(dicts(assign_shards(make_skewed_df(spark, 3), 8)), 8)
    assert assign_shards(no_documents, 8).count() == 0


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_skewed_df(spark, 100), 2),
        str(tmp_path / "out"),
        rows_per_part=20,
    )
    for shard in range(2):
        files = sorted((tmp_path / "out").glob(f"shard={shard}/part=*/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert (len(files), slots) == (3, list(range(50)))


def test_query_returns_size_and_checksum_for_each_document(corpus):
    rows = dicts(interleaved_shards(corpus.spark, corpus.folder))
    texts = {row["doc_id"]: row["text"].encode() for row in dicts(corpus.documents)}
    assert_balanced_and_contiguous(rows, 8)
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
