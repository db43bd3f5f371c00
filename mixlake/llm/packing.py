"""Pack documents into fixed-capacity training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A bitset subset-sum over the available lengths then selects
the combination that leaves the least unused capacity, and those pieces are removed from the pool. Pieces are
hash-partitioned into shards of bounded size, so each shard follows the length distribution of the corpus. Shards are
packed independently, at the cost of about one partially filled sequence per shard.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from mixlake.llm.chunks import lengths_to_offsets, concat_ranges, limit_arrow_batch_size
from mixlake.llm.tokens import Encoder
from mixlake.session import materialize

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document with the ``tokenizer`` definition, append ``eos_id``, and split if over ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Null or empty text yields only ``eos_id``. Every row is treated as a document, including
    duplicates and rows with a null ID. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_tokenizer.value)
        for batch in batches:
            row_offset = 0
            for ids in encoder.encode(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(ids)), ids, capacity, eos_id
                )
                row_offset += len(ids)

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.Array, capacity: int, eos_id: int
) -> pa.RecordBatch:
    lengths = ids.value_lengths().to_numpy()
    tokens = np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), eos_id).astype(
        "<u4", copy=False
    )
    counts = lengths // capacity + 1
    doc_idx = np.repeat(np.arange(len(ids)), counts)
    piece_idx = concat_ranges(np.zeros_like(counts), counts)
    length = np.minimum(lengths[doc_idx] + 1 - piece_idx * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer((tokens.itemsize * lengths_to_offsets(length)).astype(np.int32)),
        pa.py_buffer(tokens),
    ]
    binary_ids = pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers)
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        piece_idx * capacity,
        length,
        binary_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def find_best_subset_sum(
    length_counts: Mapping[int, int], lengths: Sequence[int], capacity: int
) -> list[int]:
    """Return the available lengths with the largest sum that does not exceed ``capacity``.

    ``lengths`` holds the sorted keys of ``length_counts``. Longer pieces are tried first and the search stops at the
    first exact fit, which saves short pieces for later bins.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(min(length_counts[length], capacity // length)):
            steps.append((length, reachable))
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def minimum_slack_bins(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths in each bin.

    A combination remains optimal until its pieces run out, so it is computed once and reused.
    """
    length_counts = Counter(lengths)
    available = sorted(length_counts)
    if available and not 0 < available[0] <= available[-1] <= capacity:
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    while available:
        longest = available[-1]
        length_counts[longest] -= 1
        combination = [
            longest,
            *find_best_subset_sum(length_counts, available, capacity - longest),
        ]
        length_counts[longest] += 1
        required_counts = Counter(combination)
        n_bins = min(
            length_counts[length] // count for length, count in required_counts.items()
        )
        yield from [combination] * n_bins
        for length, count in required_counts.items():
            length_counts[length] -= n_bins * count
            if not length_counts[length]:
                available.remove(length)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, replacing any existing columns with those names.

    Every row is assigned exactly once, including duplicates. Ties in length are broken by ``doc_id`` and ``piece``.
    Only the keys and lengths are shuffled to the packing tasks, about ``pieces_per_shard`` rows each.
    """
    input_df = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        input_df.select(
            monotonically_increasing_id().alias("row"), struct("*").alias("own")
        )
    )
    n_shards = max(1, -(-indexed.count() // pieces_per_shard))
    piece_metadata = indexed.select("row", "own.doc_id", "own.piece", "own.length")
    shard_id = pmod(xxhash64(coalesce("doc_id", "row"), "piece"), lit(n_shards))

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece", "row")]
        )
        bins = list(minimum_slack_bins(table["length"].to_pylist(), capacity))
        bin_sizes = [len(combination) for combination in bins]
        lengths = np.concatenate(bins)
        bin_idx = np.repeat(np.arange(len(bins)), bin_sizes)
        shard_offsets = lengths_to_offsets(lengths)
        offset = (
            shard_offsets[:-1] - shard_offsets[lengths_to_offsets(bin_sizes)[bin_idx]]
        )
        length_order = np.argsort(lengths, kind="stable")
        sequence_id = bin_idx[length_order] * n_shards + table["shard"][0].as_py()
        return pa.table(
            {
                "row": table["row"],
                "sequence_id": sequence_id,
                "offset": offset[length_order],
            }
        )

    by_shard = piece_metadata.withColumn("shard", shard_id).groupBy("shard")
    assignments = by_shard.applyInArrow(
        pack_shard, "row bigint, sequence_id bigint, offset bigint"
    )
    return indexed.join(assignments, "row").select("own.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part)).alias(
        "ids"
    )
    boundary_cols = [
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    ]
    return sequences.select("sequence_id", "length", ids, *boundary_cols)
