"""Exact substring deduplication: remove long repeated strings from a corpus using sharded run-length indexes.

A window is a substring of the minimum match length. Its anchor is its minimizer: the smallest hash among its shorter
fixed-length substrings. Identical windows always share an anchor, and adjacent windows usually do. Texts are split
into segments of consecutive windows with the same anchor, and segments are partitioned into indexes by anchor. This
makes the indexed text highly repetitive. Matching statistics then identify the windows that also occur elsewhere.

Segments are shuffled as hashes until their anchor is known to be shared, and are deduplicated before their bytes are
shuffled. Segments of anchors that are still skewed, such as those of boilerplate lines, are split again using longer
anchors. A single shuffle of the texts is reused to fetch segment bytes and to remove the repeated spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from mixlake.llm.chunks import (
    TextChunk,
    RollingHash,
    iter_utf8_bytes,
    iter_chunks,
    concat_ranges,
    run_start_mask,
)
from mixlake.llm.run_length_index import RunLengthIndex
from mixlake.llm.tables import broadcast_ids_if_small
from mixlake.operators.frames import aggregate, project
from mixlake.operators.joins import lookup_join
from mixlake.session import materialize, materialized

Batches = Iterator[pa.RecordBatch]

# Maximum windows per segment. Periodic text has a single anchor throughout and would otherwise never be split.
_SEGMENT_WINDOWS = 256

# Anchors are added to an index until it reaches this size, at which index construction is fastest.
_INDEX_BYTES = 28_000


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the repeated substring search.

    ``window`` is the minimum match length and ``anchor`` is the anchor length, both in bytes. An anchor is considered
    skewed when it has more than ``crowd`` distinct segments.
    """

    window: int = 200
    anchor: int = 40
    crowd: int = 1000

    def finer(self) -> RepeatSearchConfig:
        """Return a config with a longer anchor length for splitting skewed anchors.

        The length is capped at ``window``, at which point each anchor has only one distinct segment.
        """
        return replace(self, anchor=min(3 * self.anchor, self.window))


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove every byte covered by a window that also occurs elsewhere, including within the same text.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the ``start`` and exclusive ``end`` of each maximal removed range) and
    ``kept`` (the remaining UTF-8 bytes) for each row. A span boundary may split a multi-byte character. All occurrences
    are removed, including overlapping ones, and matches never cross documents. Text is never truncated, and null text
    is treated as empty. Every row is a document regardless of its ID, so the text of a duplicate row counts as
    repeated. Other columns are ignored.
    """
    texts = project(
        docs,
        id="struct(doc_id, hash(text) AS version)",
        data="binary(coalesce(text, ''))",
    )
    spans = _find_repeated_spans(
        texts, project(texts, "id", "data", copies="1L"), config
    )
    joined = texts.join(
        aggregate(spans, ["id"], marks="collect_list(struct(start, end))"), "id", "left"
    )
    remove_udf = arrow_udf(
        _remove_spans,
        "struct<spans: array<struct<start: bigint, end: bigint>>, kept: binary>",
    )
    results = joined.select(
        "id.doc_id",
        length("data").cast("bigint").alias("n_bytes"),
        remove_udf("data", "marks"),
    )
    return results.toDF("doc_id", "n_bytes", "cut").select("doc_id", "n_bytes", "cut.*")


def _find_repeated_spans(
    texts: DataFrame, texts_with_counts: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Return the ``start`` and ``end`` of each run of repeated windows in ``texts``.

    ``texts_with_counts`` holds the same rows with an additional ``copies`` count.
    """
    with materialized(_segment_texts(texts_with_counts, config)) as segments:
        shared_anchors = aggregate(
            segments, ["anchor"], shared="sum(copies) > 1 OR bool_or(recurs)"
        ).filter("shared")
        candidates = materialize(
            lookup_join(segments, shared_anchors, ["anchor"], "left_semi")
        )
    dedup_aggs = {
        "copies": "sum(copies)",
        **{name: f"first({name})" for name in ("id", "start", "length")},
    }
    deduped = materialize(aggregate(candidates, ["anchor", "digest"], **dedup_aggs))
    skewed_anchors = broadcast_ids_if_small(
        aggregate(deduped, ["anchor"], kinds="count(*)").filter(
            col("kinds") > config.crowd
        )
    )
    if config.anchor < config.window and skewed_anchors.count():
        skewed_segments = deduped.join(skewed_anchors, "anchor", "left_semi")
        source_texts = texts.join(
            broadcast_ids_if_small(skewed_segments.select("id").distinct()),
            "id",
            "left_semi",
        )
        segment_texts = materialize(
            project(
                _with_segment_bytes(skewed_segments, source_texts),
                "data",
                "copies",
                id="struct(anchor, digest)",
            )
        )
        matches = _find_segment_repeats(
            _with_segment_bytes(
                deduped.join(skewed_anchors, "anchor", "left_anti"), texts
            ),
            config.window,
        )
        matches = matches.union(
            _find_repeated_spans(
                segment_texts.drop("copies"), segment_texts, config.finer()
            ).select("id.*", "start", "end")
        )
    else:
        matches = _find_segment_repeats(
            _with_segment_bytes(deduped, texts), config.window
        )
    occurrences = lookup_join(
        candidates.withColumnRenamed("start", "origin"),
        matches,
        ["anchor", "digest"],
        "inner",
    )
    return project(occurrences, "id", start="origin + start", end="origin + end")


def _segment_texts(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    names = ["id", "copies", "anchor", "digest", "start", "length", "recurs"]

    def segment_batches(batches: Batches) -> Batches:
        for batch in batches:
            offset = 0
            for chunk in iter_chunks(iter_utf8_bytes(batch["data"])):
                text_idx, *cols = _segment_chunk(chunk, config)
                yield pa.record_batch(
                    [
                        *batch.select(["id", "copies"]).take(offset + text_idx).columns,
                        *cols,
                    ],
                    names,
                )
                offset += len(chunk)

    types = {"id": texts.schema["id"].dataType.simpleString(), "recurs": "boolean"}
    return texts.mapInArrow(
        segment_batches,
        ", ".join(f"{name} {types.get(name, 'bigint')}" for name in names),
    )


def _segment_chunk(
    chunk: TextChunk, config: RepeatSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, anchor, digest, start, length, and whether its anchor recurs in the chunk.

    Every window belongs to exactly one segment. A segment whose anchor no other segment shares can contain a repeat
    only if that anchor recurs.
    """
    hasher = RollingHash(chunk.data)
    anchor_bytes = min(config.anchor, config.window)
    hashes = hasher.sliding(anchor_bytes).view(np.int64)
    anchors = _sliding_minimum(hashes, config.window - anchor_bytes + 1)
    is_boundary = np.pad(run_start_mask(anchors), (0, len(chunk.data) - len(anchors)))
    is_boundary[chunk.offsets[:-1]] = True
    run_starts = np.flatnonzero(is_boundary)
    text_idx = chunk.owners(run_starts)
    run_ends = np.minimum(
        np.append(run_starts[1:], len(is_boundary)),
        chunk.offsets[text_idx + 1] - config.window,
    )
    n_segments = -((run_starts - run_ends).clip(max=0) // _SEGMENT_WINDOWS)
    run_idx = np.repeat(np.arange(len(run_starts)), n_segments)
    starts = run_starts[run_idx] + _SEGMENT_WINDOWS * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    ends = np.minimum(starts + _SEGMENT_WINDOWS, run_ends[run_idx]) + config.window - 1
    text_idx = text_idx[run_idx]
    anchors = anchors[starts]
    digests = hasher.of(starts, ends).view(np.int64)
    return (
        text_idx,
        anchors,
        digests,
        starts - chunk.offsets[text_idx],
        ends - starts,
        _is_duplicated(anchors, hashes),
    )


def _is_duplicated(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return whether each key occurs more than once in ``values``. A prefilter on low bits drops most non-matches."""
    prefilter = np.zeros(2**16, bool)
    prefilter[keys.astype(np.uint16)] = True
    candidates = np.sort(values[prefilter.take(values.astype(np.uint16))])
    return (
        np.searchsorted(candidates, keys, "right") - np.searchsorted(candidates, keys)
        > 1
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Join to ``texts`` to fetch segment bytes. Spark reuses the ``texts`` shuffle across joins to identical rows."""
    return project(
        segments.join(texts, "id"),
        "anchor",
        "digest",
        "copies",
        data="substring(data, start + 1, length)",
    )


def _find_segment_repeats(segments: DataFrame, window: int) -> DataFrame:
    """Find runs of repeated windows in each distinct segment. All segments of an anchor go into the same index."""
    names = ["anchor", "digest", "start", "end"]

    def find_shard_repeats(shard: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        anchors, digests, data = zip(*shard, strict=True)
        anchors = np.array(anchors)
        digests = np.array(digests)
        chunk = TextChunk(data)
        is_repeat = RunLengthIndex.build(chunk).matching_statistics() >= window
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
        )
        segment_idx = chunk.owners(run_starts)
        offsets = chunk.offsets[segment_idx]
        cols = [
            anchors[segment_idx],
            digests[segment_idx],
            run_starts - offsets,
            run_ends - offsets + window - 1,
        ]
        return pa.record_batch(cols, names).filter(
            (run_start_mask(anchors) | run_start_mask(digests))[segment_idx]
        )

    def process_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        shard, shard_bytes = [], 0
        for _, anchor_rows in groupby(rows, itemgetter(0)):
            for anchor, digest, copies, data in anchor_rows:
                # Two copies are enough to detect a repeat; more would only lengthen the runs in the index.
                shard += [(anchor, digest, data)] * min(copies, 2)
                shard_bytes += len(data) * min(copies, 2)
            if shard_bytes >= _INDEX_BYTES:
                yield find_shard_repeats(shard)
                shard, shard_bytes = [], 0
        if shard:
            yield find_shard_repeats(shard)

    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in names)
    )


def _remove_spans(texts: pa.Array, marks: pa.Array) -> pa.Array:
    """Merge each text's overlapping ranges in ``marks`` into spans, and concatenate the bytes outside them."""
    spans, cleaned_texts, offset = [], [], 0
    all_starts, all_ends = (column.to_numpy() for column in marks.flatten().flatten())
    for text, count in zip(
        iter_utf8_bytes(texts),
        marks.value_lengths().fill_null(0).to_pylist(),
        strict=True,
    ):
        starts = np.append(np.sort(all_starts[offset : offset + count]), len(text) + 1)
        ends = np.append(-1, np.sort(all_ends[offset : offset + count]))
        gap_starts, gap_ends = (
            ends[ends < starts].tolist(),
            starts[ends < starts].tolist(),
        )
        spans.append(list(zip(gap_ends[:-1], gap_starts[1:], strict=True)))
        cleaned_texts.append(
            b"".join(
                text[max(start, 0) : end]
                for start, end in zip(gap_starts, gap_ends, strict=True)
            )
        )
        offset += count
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    return pa.StructArray.from_arrays(
        [pa.array(spans, span_type), pa.array(cleaned_texts, pa.binary())],
        ["spans", "kept"],
    )
