"""Run-length BWT index (the r-index of Gagie, Navarro and Prezza) and self-matching statistics for a set of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from mixlake.llm.chunks import TextChunk, lengths_to_offsets, run_start_mask

_WORD_BYTES = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of ``symbols``. The last symbol must be unique.

    Uses generalized prefix doubling. Each pass packs as many ranks into one integer key as fit alongside the
    position, sorts the keys, and excludes suffixes with a unique rank from later passes.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    ranks = symbols.astype(np.int64)
    order = np.arange(size)
    tied_rows, prefix_len = np.arange(size), 1
    while len(tied_rows):
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        positions = order[tied_rows]
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = ranks[positions]
        for i in range(1, max(ranks_per_key, 2)):
            keys <<= rank_bits
            keys |= ranks.take(positions + i * prefix_len, mode="clip")
        if ranks_per_key >= 2:
            keys = np.sort(keys << position_bits | positions)
            positions = keys & (2**position_bits - 1)
            keys = keys >> position_bits
        else:
            key_order = np.argsort(keys)
            positions = positions[key_order]
            keys = keys[key_order]
        is_run_start = run_start_mask(keys)
        order[tied_rows], ranks[positions] = positions, np.maximum.accumulate(
            tied_rows * is_run_start
        )
        tied_rows = tied_rows[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_len = prefix_len * max(ranks_per_key, 2)
    return order


@dataclass(frozen=True)
class RunLengthIndex:
    """Run-length encoded Burrows-Wheeler transform of ``texts``, with suffix array samples at both ends of each run.

    A repetitive collection has few runs. Text ``i`` is terminated by the sentinel ``i``, and byte values are offset
    by the number of texts, so matches never cross text boundaries.
    """

    texts: TextChunk
    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, texts: TextChunk) -> RunLengthIndex:
        """Build the index from the full suffix array, keeping only the BWT runs and their samples."""
        symbols = texts.data.astype(np.int32) + len(texts)
        symbols[texts.offsets[1:] - 1] = np.arange(len(texts))
        order = suffix_array(symbols)
        bwt = symbols[order - 1]
        run_starts = np.flatnonzero(run_start_mask(bwt))
        lengths = np.diff(run_starts, append=len(order))
        return cls(
            texts,
            bwt[run_starts],
            lengths,
            order[run_starts],
            order[lengths_to_offsets(lengths)[1:] - 1],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

        The longest match is with an adjacent suffix in the suffix array. Within a run, both suffixes are preceded by
        the same symbol, so the match is the previous position's match minus its first byte. Texts therefore only need
        comparing at the sampled run boundaries; a running maximum then propagates each match to its end position.
        """
        run_starts = self.first_samples[1:]
        prev_run_ends = self.last_samples[:-1]
        lcp = self._common_prefixes(prev_run_ends, run_starts)
        positions = np.arange(len(self.texts.data))
        match_ends = positions.copy()
        match_ends[run_starts] += lcp
        match_ends[prev_run_ends] = np.maximum(
            match_ends[prev_run_ends], prev_run_ends + lcp
        )
        return np.maximum.accumulate(match_ends) - positions

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, comparing one machine word at a time."""
        padded = np.pad(self.texts.data, (0, _WORD_BYTES))
        words = np.ndarray(len(self.texts.data), "<u8", padded, strides=(1,)).copy()
        text_ends = np.repeat(self.texts.offsets[1:] - 1, self.texts.lengths + 1)
        max_lcp = np.minimum(text_ends[left] - left, text_ends[right] - right)
        lcp = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        offset = 0
        while len(active):
            diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
            lcp[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            offset += _WORD_BYTES
            active = active[(diff_bits == 0) & (max_lcp[active] > offset)]
        return np.minimum(lcp, max_lcp)
