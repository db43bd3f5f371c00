"""Word shingle sets, MinHash signatures, and exact pairwise intersection sizes for small groups of sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from mixlake.llm.chunks import (
    RollingHash,
    iter_utf8_bytes,
    iter_chunks,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    sorted_distinct,
)

NUM_PERMUTATIONS = 128

_PERMUTATIONS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)[
        :, None
    ]
    | 1
)
_BLOCK_SIZE = 2048


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words produces one
    shingle; a null text or one with no words produces none.
    """
    for chunk in iter_chunks(text.lower() for text in iter_utf8_bytes(texts)):
        starts, ends = chunk.words()
        text_ids = chunk.owners(starts)
        n_words = np.bincount(text_ids, minlength=len(chunk))
        text_offsets = lengths_to_offsets(n_words + width)
        padded = np.zeros(text_offsets[-1] + width, np.uint64)
        padded[np.arange(len(text_ids)) + width * text_ids] = RollingHash(
            chunk.data
        ).of(starts, ends)
        hashes = np.zeros(text_offsets[-1], np.uint64)
        for offset in range(width):
            hashes = mix64(hashes + padded[offset : offset + len(hashes)])
        for start, count in zip(
            text_offsets, np.maximum(n_words - width + 1, n_words > 0), strict=False
        ):
            yield sorted_distinct(hashes[start : start + count])


def minhash_signature(shingles: np.ndarray) -> bytes:
    """Return a 16-bit MinHash value per permutation. The fraction of matching values estimates Jaccard similarity."""
    min_hashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _BLOCK_SIZE):
        np.minimum(
            min_hashes,
            (
                _PERMUTATIONS * shingles[start : start + _BLOCK_SIZE].astype(np.uint32)
            ).min(axis=1),
            out=min_hashes,
        )
    return min_hashes.astype("<u2").tobytes()


def signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Decode ``signatures`` into a matrix with one row of MinHash values per signature."""
    return np.frombuffer(b"".join(iter_utf8_bytes(signatures)), "<u2").reshape(
        -1, NUM_PERMUTATIONS
    )


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the pairwise intersection sizes of ``sets`` by multiplying their incidence matrix by its transpose."""
    sizes = [len(shingles) for shingles in sets]
    members = np.concatenate(sets)
    order = np.argsort(members, kind="stable")
    is_run_start = run_start_mask(members[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    counts = np.zeros((len(sets), len(sets)))
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _BLOCK_SIZE):
        block = slice(*np.searchsorted(columns, [start, start + _BLOCK_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_BLOCK_SIZE, n_columns - start)), np.float32
        )
        incidence[set_ids[block], columns[block] - start] = 1
        counts += incidence @ incidence.T
    np.fill_diagonal(counts, sizes)
    return counts.astype(np.int64)
