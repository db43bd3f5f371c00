"""Benchmark decontamination using SimHash over sliding windows of the same length as each benchmark item.

Items and windows are sets of word shingles with IDF-style weights, so phrases common to many items contribute little.
A window and an item of the same size form a candidate pair if their 64-bit SimHash fingerprints are within a Hamming
radius. They match if their exact weighted Jaccard similarity meets the threshold.

Candidates are generated by multi-index hashing. Fingerprints are split into blocks, and any two within the radius
differ by at most ``radius // blocks`` bits in at least one block. Each item is indexed under every block value within
that distance.

A window starts at every word, but is only fingerprinted if it contains enough benchmark shingle weight to meet the
threshold for some item. This pruning loses no matches. A Bloom filter is applied before the shingle lookup to avoid
shuffling every shingle when the benchmark is too large to broadcast. All row processing uses DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import DataFrame

from mixlake.llm.tables import broadcast_ids_if_small, apply_bloom_filter
from mixlake.operators.frames import aggregate, with_columns, project
from mixlake.session import materialize

FINGERPRINT_BITS = 64

# Weight of a shingle that occurs in at most one item. It decreases by one each time the item count doubles.
_MAX_SHINGLE_WEIGHT = 8

# Window start positions per segment, one for each bit of a 64-bit mask.
_SEGMENT_WORDS = 64

_WORDS_EXPR = r"regexp_extract_all(lower(text), '[a-z\\p{L}\\p{N}\\p{M}]++', 0)"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Matching settings: words per shingle, similarity threshold, Hamming radius and number of index blocks."""

    shingle_words: int = 5
    similarity: float = 0.75
    radius: int = 17
    blocks: int = 6

    def shingle_at(self, position: str) -> str:
        """Build SQL that hashes the shingle of ``words`` at ``position``. Text shorter than a shingle yields one."""
        return f"xxhash64({', '.join(f'get(words, {position} + {offset})' for offset in range(self.shingle_words))})"

    @property
    def places(self) -> str:
        """SQL expression for the number of shingles in ``words``."""
        return f"greatest(size(words) - {self.shingle_words - 1}, 1)"

    def shingles_in_order(self, start: str, size: str) -> str:
        """Build SQL for up to ``size`` consecutive shingle hashes of ``words``, beginning at ``start``."""
        positions = f"sequence({start}, least({start} + {size}, {self.places}) - 1)"
        return f"transform({positions}, place -> {self.shingle_at('place')})"

    def shingles(self, start: str, size: str) -> str:
        """Build SQL for the distinct hashes in ``shingles_in_order``."""
        return f"array_distinct({self.shingles_in_order(start, size)})"

    @property
    def flips(self) -> int:
        """Hamming radius per block."""
        return self.radius // self.blocks

    @property
    def block_bits(self) -> list[tuple[int, int]]:
        """Half-open bit range of each block."""
        return list(
            pairwise(
                FINGERPRINT_BITS * block // self.blocks
                for block in range(self.blocks + 1)
            )
        )

    def first_near_block(self, xor_expr: str) -> str:
        """Build SQL for the first block within the per-block radius, given the XOR of two fingerprints."""
        cases = (
            f"WHEN bit_count({_extract_bits(xor_expr, low, high)}) <= {self.flips} THEN {block}"
            for block, (low, high) in enumerate(self.block_bits)
        )
        return f"CASE {' '.join(cases)} END"

    def block_keys(self, max_flips: int) -> str:
        """Build SQL for the index keys of ``fingerprint``: one per block and value within ``max_flips`` bit flips."""
        keys = []
        for block, (low, high) in enumerate(self.block_bits):
            flip_groups = (
                combinations(range(high - low), count) for count in range(max_flips + 1)
            )
            masks = ", ".join(
                f"{sum(1 << bit for bit in bits)}L"
                for group in flip_groups
                for bits in group
            )
            value = _extract_bits("fingerprint", low, high)
            keys.append(
                f"transform(array({masks}), mask -> ({value} ^ mask) * {self.blocks} + {block})"
            )
        return f"concat({', '.join(keys)})"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Find the best matching window for each ``benchmark`` item (``item_id``, ``text``) contained in each document.

    Returns ``doc_id``, ``item_id``, ``similarity``, ``start`` (word offset; ties go to the earliest window) and the
    ``hamming`` distance. Words are lowercased runs of letters and digits, and texts are never truncated.
    Rows with a null id, null text or no words never match. An item shorter than a shingle only matches a document
    consisting of exactly those words. Duplicate rows do not produce duplicate matches. Other columns are ignored.
    """
    shingled = project(
        _with_words(benchmark, "item_id"), "item_id", "words", size=config.places
    ).filter("size(words) > 0")
    shingled = materialize(
        project(
            shingled, "item_id", "size", shingles=config.shingles("0", "size")
        ).distinct()
    )
    weights = broadcast_ids_if_small(_compute_shingle_weights(shingled))
    items = broadcast_ids_if_small(
        _with_fingerprint(shingled, ["item_id", "size"], weights, by_weight=True)
    )
    windows = _with_fingerprint(
        _find_candidate_windows(docs, items, config),
        ["doc_id", "start", "size"],
        weights,
    )

    index = project(
        items,
        "size",
        item_fingerprint="fingerprint",
        key=f"explode({config.block_keys(config.flips)})",
    )
    hits = with_columns(windows, key=f"explode({config.block_keys(0)})").join(
        broadcast_ids_if_small(index.distinct()), ["size", "key"]
    )
    candidates = with_columns(
        hits, hamming="bit_count(fingerprint ^ item_fingerprint)"
    ).filter(f"hamming <= {config.radius}")
    item_lookup = project(
        items,
        "item_id",
        "size",
        "by_weight",
        item_fingerprint="fingerprint",
        item_weight="weight",
    )
    # A pair can collide in several blocks. Keeping only the first deduplicates it without tracking seen pairs.
    deduplicated = candidates.filter(
        f"key % {config.blocks} = {config.first_near_block('fingerprint ^ item_fingerprint')}"
    )
    pairs = deduplicated.join(item_lookup, ["size", "item_fingerprint"])

    shared_weight = "aggregate(by_weight, 0L, (sum, own) -> sum + own.weight * size(array_intersect(own.shingles, shingles)))"
    scored = with_columns(
        with_columns(pairs, shared=shared_weight),
        similarity="shared / (weight + item_weight - shared)",
    )
    best_window = (
        "min_by(struct(similarity, start, hamming), struct(-similarity, start))"
    )
    matches = aggregate(
        scored.filter(f"similarity >= {config.similarity}"),
        ["doc_id", "item_id"],
        best=best_window,
    )
    return matches.select("doc_id", "item_id", "best.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_items``, preserving the input schema."""
    contaminated = (
        find_benchmark_items(docs, benchmark, config).select("doc_id").distinct()
    )
    return docs.join(broadcast_ids_if_small(contaminated), "doc_id", "left_anti").to(
        docs.schema
    )


def _extract_bits(expr: str, low: int, high: int) -> str:
    return f"(shiftrightunsigned({expr}, {low}) & {(1 << high - low) - 1})"


def _with_words(df: DataFrame, key: str, *extra_cols: str) -> DataFrame:
    return project(
        df.filter(f"{key} IS NOT NULL AND text IS NOT NULL"),
        key,
        *extra_cols,
        words=_WORDS_EXPR,
    )


def _join_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join document text onto ``candidates``. A Bloom filter limits the shuffle if they are too large to broadcast."""
    hash_col = {"id_hash": "xxhash64(doc_id)"}
    prefiltered = apply_bloom_filter(
        project(docs, "doc_id", "text", **hash_col),
        project(candidates, **hash_col),
        "id_hash",
    )
    return prefiltered.drop("id_hash").join(candidates, "doc_id")


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    weight = f"greatest({_MAX_SHINGLE_WEIGHT + 1} - length(bin(count(*))), 1)"
    return aggregate(
        project(items, shingle="explode(shingles)"), ["shingle"], shingle_weight=weight
    )


def _with_fingerprint(
    sets: DataFrame, keys: Sequence[str], weights: DataFrame, by_weight: bool = False
) -> DataFrame:
    """Add each set's total ``weight``, SimHash ``fingerprint`` and, optionally, its shingles grouped ``by_weight``."""
    exploded = with_columns(sets, shingle="explode_outer(shingles)").join(
        weights, "shingle", "left"
    )
    exploded = exploded.fillna({"shingle_weight": _MAX_SHINGLE_WEIGHT})
    majority_bits = (
        f"if(2 * sum(getbit(shingle, {bit}) * shingle_weight) > sum(shingle_weight), shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    fingerprint = (
        f"aggregate(array({', '.join(majority_bits)}), 0L, (bits, bit) -> bits | bit)"
    )
    fingerprinted = aggregate(
        exploded,
        [*keys, "shingles"],
        weight="sum(shingle_weight)",
        fingerprint=fingerprint,
    )
    if not by_weight:
        return fingerprinted
    weight_groups = aggregate(
        exploded, [*keys, "shingles", "shingle_weight"], own="collect_list(shingle)"
    )
    groups_expr = "collect_list(struct(shingle_weight AS weight, own AS shingles))"
    return fingerprinted.join(
        aggregate(weight_groups, [*keys, "shingles"], by_weight=groups_expr),
        [*keys, "shingles"],
    )


def _find_candidate_windows(
    docs: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return the ``shingles`` of windows with enough shared weight to possibly match an item of the same ``size``."""
    item_shingles = project(
        with_columns(items, own="explode(by_weight)"),
        "size",
        "weight",
        "own",
        shingle="explode(own.shingles)",
    )
    shares = broadcast_ids_if_small(
        aggregate(item_shingles, ["shingle", "size"], share="max(own.weight / weight)")
    )
    positions = with_columns(
        _with_words(docs, "doc_id"), place=f"explode(sequence(0, {config.places} - 1))"
    )
    doc_shingles = project(
        positions,
        "doc_id",
        "place",
        places=config.places,
        shingle=config.shingle_at("place"),
    )
    window_starts = "sequence(greatest(place - size + 1, 0), least(place, greatest(places - size, 0)))"
    windows = with_columns(
        apply_bloom_filter(doc_shingles, shares, "shingle").join(shares, "shingle"),
        start=f"explode({window_starts})",
    )
    window_shares = aggregate(windows, ["doc_id", "start", "size"], share="sum(share)")
    # The tolerance allows for floating-point error in the sum.
    return _extract_window_shingles(
        docs, window_shares.filter(f"share >= {config.similarity} - 1e-9"), config
    )


def _extract_window_shingles(
    docs: DataFrame, windows: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Extract the ``shingles`` for each of the ``windows`` (``doc_id``, ``start``, ``size``).

    Each text is first split into short segments, and windows are sliced from those. A text that repeats a passage has
    a window at every word, so copying the full text to each window would use memory quadratic in its length.
    """
    keys = ["doc_id", "size", f"start - start % {_SEGMENT_WORDS} AS origin"]
    segments = aggregate(
        windows, keys, starts=f"bit_or(shiftleft(1L, start % {_SEGMENT_WORDS}))"
    )
    doc_segments = broadcast_ids_if_small(
        aggregate(
            segments, ["doc_id"], stretches="collect_list(struct(size, origin, starts))"
        )
    )
    texts = _with_words(_join_texts(docs, doc_segments), "doc_id", "stretches")

    # Texts with the same id share segments, so a segment may start past the end of a shorter text.
    in_bounds = f"filter(stretches, own -> own.origin < {config.places})"
    hashes = config.shingles_in_order("own.origin", f"own.size + {_SEGMENT_WORDS - 1}")
    segment_expr = f"struct(own.size AS size, own.origin AS origin, own.starts AS starts, {hashes} AS hashes)"
    hashed_segments = project(
        texts, "doc_id", f"inline(transform({in_bounds}, own -> {segment_expr}))"
    )
    window_offsets = with_columns(
        hashed_segments, step=f"explode(sequence(0, {_SEGMENT_WORDS - 1}))"
    ).filter("getbit(starts, step) = 1")
    shingles = "array_distinct(slice(hashes, step + 1, size))"
    return project(
        window_offsets, "doc_id", start="origin + step", size="size", shingles=shingles
    ).distinct()
