"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Pieces are hashed into partitions of bounded size, and each partition is bin-packed with best-fit
decreasing. A partition is certified optimal if its sequence count meets a lower bound. Partitions
with an optimality gap keep their full sequences; the rest are reshuffled and repacked.
"""

from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from adrank.llm.columns import text_or_empty, unwrap_rows, wrap_rows
from adrank.llm.kernels.bins import pack_partition
from adrank.llm.kernels.tokens import cut_pieces
from adrank.monitoring import logger
from adrank.session import materialize

PIECES_PER_PARTITION = 20_000

_PLACEMENT_SCHEMA = (
    "key long, length long, sequence_id long, offset long, filled long, gap long"
)


def tokenize_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's last piece can be shorter than
    ``capacity``. The ``tokenizers`` file is read on the driver and serialized with the tasks.

    A null or empty text yields only ``end_id``. Duplicate rows and rows with a null id each get
    their own pieces. Empty input produces empty output. Other columns are not read.
    """
    texts = documents.select("doc_id", text_or_empty("text").alias("text"))
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        partial(cut_pieces, tokenizer_json, end_id, capacity),
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    exchanges: int = 3,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, placing pieces contiguously.

    ``certified`` is true if the piece's sequence is full or its partition meets its lower bound.
    Pieces are reshuffled at most ``exchanges`` times, and only while that reduces the sequence
    count; repacking never increases it. Only keys and lengths are needed for these shuffles.

    A ``length`` outside 1 to ``capacity`` raises an error. Pieces of equal length are placed in
    input order, and duplicate rows are placed separately. Empty input produces empty output. Other
    columns pass through, except that those named like the new columns are overwritten.
    """
    length = col("length").cast("long")
    length_error = raise_error(lit(f"a piece must be 1 to {capacity} tokens long"))
    validated_length = when(length.between(1, capacity), length).otherwise(length_error)
    # Materialize the generated keys so that recomputation cannot change them.
    keyed = materialize(
        wrap_rows(pieces, key=monotonically_increasing_id(), length=validated_length)
    )

    needs_repack = (col("gap") > 0) & (col("filled") < capacity)
    is_first_piece = col("offset") == 0
    pending = keyed.selectExpr("key", "length", "key AS sequence_id", "0L AS offset")
    num_pending_pieces = num_pending_sequences = keyed.count()
    finalized = []
    for iteration in range(exchanges + 1):
        num_partitions = num_pending_pieces // pieces_per_partition + 1
        placements = materialize(
            _repartition_and_pack(pending, capacity, num_partitions, iteration)
        )
        count_before = num_pending_sequences
        count_after, num_pending_pieces, num_pending_sequences = placements.agg(
            count_if(is_first_piece),
            count_if(needs_repack),
            count_if(needs_repack & is_first_piece),
        ).first()
        logger.info(
            "packed %d sequences into %d, %d uncertified",
            count_before,
            count_after,
            num_pending_sequences,
        )
        if (
            not num_pending_pieces
            or count_after == count_before
            or num_partitions == 1
            or iteration == exchanges
        ):
            break
        finalized.append(placements.filter(~needs_repack))
        pending = placements.filter(needs_repack)

    all_placements = reduce(DataFrame.unionByName, finalized, placements).withColumn(
        "certified", ~needs_repack
    )
    return unwrap_rows(
        keyed.join(all_placements, "key"), "sequence_id", "offset", "certified"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: concatenated ``ids``, per-piece ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _repartition_and_pack(
    pending: DataFrame, capacity: int, num_partitions: int, seed: int
) -> DataFrame:
    """Hash-partition pieces by ``sequence_id`` and pack each partition.

    Sequences stay intact during the shuffle, so a partition can always fall back to its input packing.
    """
    partition_id = pmod(xxhash64(lit(seed), "sequence_id"), lit(num_partitions))
    grouped = pending.withColumn("partition", partition_id).groupBy("partition")
    return grouped.applyInArrow(
        lambda pieces: pack_partition(pieces, capacity), _PLACEMENT_SCHEMA
    )
