"""Near-duplicate detection using a chosen-path set similarity join (Christiani, Pagh and Sivertsen).

Each tree starts with all documents at its root. A node's hash selects one position of the MinHash signature, and its
documents are partitioned by their token at that position, so two documents reach the same child with probability
equal to their similarity. Nodes are split until they are small enough for all-pairs comparison, and enough independent
trees are built to reach the target recall.

Only connected components are needed, so documents already known to be connected are never compared again:

1. Identical shingle sets are deduplicated to one representative document.
2. Each document is compared, in small batches, with its most frequent node head (the smallest id in a node). This
   connects a large cluster of near-duplicates in time linear in its size.
3. A node becomes a leaf when few of its documents are outside its largest component. It is split into tiles of bounded
   size for all-pairs signature comparison, and candidates are then verified against the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode_outer

from mixlake.llm.chunks import (
    mix64,
    lengths_to_offsets,
    run_start_mask,
    limit_arrow_batch_size,
)
from mixlake.llm.components import connected_components, dense_connected_components
from mixlake.llm.shingles import (
    NUM_PERMUTATIONS,
    intersection_sizes,
    iter_shingle_sets,
    minhash_signature,
    signature_matrix,
)
from mixlake.llm.tables import broadcast_ids_if_small
from mixlake.operators.frames import aggregate, with_columns, project, union_all
from mixlake.operators.joins import lookup_join
from mixlake.session import materialize

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and tree construction settings for the chosen-path join.

    Documents are linked when their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. ``recall`` is the probability that a pair exactly at the threshold shares a node after the first
    ``levels`` levels; more similar pairs are missed far less often. Node sizes are checked every ``levels`` levels.

    A block holds about ``block_documents`` documents, or fewer if their total exceeds ``block_shingles``. A node is a
    leaf if the documents outside its largest component fit in ``leaf_blocks`` blocks. A node that is still too large
    after ``max_descents`` is compared exhaustively, block by block. A head is compared with up to ``cell_documents``
    documents at a time, or fewer if their total exceeds ``cell_shingles``.
    """

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.9999
    levels: int = 4
    block_documents: int = 256
    block_shingles: int = 2**19
    leaf_blocks: int = 4
    max_descents: int = 8
    cell_documents: int = 32
    cell_shingles: int = 2**15

    @property
    def trees(self) -> int:
        """Number of trees needed for the target recall, given that all trees sample the same signature."""
        n, p = NUM_PERMUTATIONS, self.percent / 100
        agreements = [
            (math.comb(n, k) * p**k * (1 - p) ** (n - k), 1 - (k / n) ** self.levels)
            for k in range(n + 1)
        ]
        return next(
            t
            for t in count(1)
            if sum(prob * miss**t for prob, miss in agreements) <= 1 - self.recall
        )

    @property
    def branches(self) -> int:
        """Number of paths from an oversized node, chosen so that a pair at the threshold is expected to share two."""
        return math.ceil(2 / (self.percent / 100) ** self.levels)

    @property
    def min_agreement(self) -> float:
        """Minimum matching tokens for a candidate pair: five standard deviations below the mean at the threshold."""
        n, p = NUM_PERMUTATIONS, self.percent / 100
        return n * p - 5 * math.sqrt(n * p * (1 - p))


def near_duplicate_groups(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept`` for each row.

    Texts are never truncated. A text that is null or has no words has no shingles and is never linked.
    ``doc_id`` must identify the text, and duplicate rows get identical results. Rows with a null id are excluded from
    matching, get a null component and are kept. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(_compute_sketches(texts, config))
    min_exprs = {name: f"min({name})" for name in ("doc_id", "n_shingles", "signature")}
    sets = materialize(
        aggregate(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"),
            ["digest"],
            **min_exprs,
        )
    )

    nodes = _descend_paths(
        with_columns(sets, node="0L"), config.trees, config.levels
    ).select("node", "doc_id", "n_shingles")
    heads = (
        aggregate(nodes, ["node"], head="min(doc_id)", last="max(doc_id)")
        .filter("head < last")
        .drop("last")
    )
    nodes = materialize(
        lookup_join(nodes, broadcast_ids_if_small(heads), ["node"], "inner")
    )
    candidates = materialize(
        texts.join(
            broadcast_ids_if_small(nodes.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
    )

    seed_components = connected_components(
        _verify_candidate_links(
            assign_cells_by_head(_with_most_frequent_head(nodes), config),
            candidates,
            config,
        )
    )
    tiles = _build_leaf_tiles(
        nodes.select("node", "doc_id"),
        materialize(_with_component(sets, seed_components)),
        config,
    )
    components = connected_components(
        seed_components.union(
            _verify_candidate_links(
                _find_candidate_cells(tiles, config), candidates, config
            )
        )
    )

    assigned = lookup_join(
        sketches,
        _with_component(sets, components).select("digest", "component"),
        ["digest"],
    )
    component_expr = "if(doc_id IS NULL, NULL, coalesce(component, doc_id))"
    return project(
        assigned,
        "doc_id",
        "n_shingles",
        component_id=component_expr,
        kept=f"doc_id <=> {component_expr}",
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each near-duplicate group, preserving the input schema."""
    groups = near_duplicate_groups(docs, config).filter("doc_id IS NOT NULL")
    doc_status = aggregate(groups, ["doc_id"], kept="bool_or(kept)", copies="count(*)")
    duplicates = broadcast_ids_if_small(doc_status.filter("NOT kept OR copies > 1"))
    deduplicated = docs.join(duplicates, "doc_id", "left_anti")
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.count():
        deduplicated = deduplicated.union(
            docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        )
    return deduplicated.to(docs.schema)


def _compute_sketches(texts: DataFrame, config: ChosenPathConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            sets = iter_shingle_sets(batch["text"], config.shingle_words)
            rows = [
                (
                    len(hashes),
                    hashlib.sha256(hashes).digest()[:16],
                    minhash_signature(hashes),
                )
                for hashes in sets
            ]
            columns = [batch["doc_id"], *map(pa.array, zip(*rows, strict=True))]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "signature"]
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, signature binary",
    )


def _descend_paths(members: DataFrame, num_paths: int, levels: int) -> DataFrame:
    """Emit one row per member and path, replacing ``node`` with the descendant reached ``levels`` below it."""

    @arrow_udf("array<bigint>")
    def find_descendants(parents: pa.Array, signatures: pa.Array) -> pa.Array:
        tokens = signature_matrix(signatures)
        nodes = mix64(
            parents.to_numpy().view(np.uint64)[:, None]
            ^ mix64(np.arange(1, num_paths + 1, dtype=np.uint64))
        )
        for _ in range(levels):
            positions = (nodes % NUM_PERMUTATIONS).astype(np.intp)
            nodes = mix64(nodes + np.take_along_axis(tokens, positions, axis=1))
        return pa.ListArray.from_arrays(
            np.arange(0, nodes.size + 1, num_paths), nodes.view(np.int64).ravel()
        )

    return members.withColumn(
        "node", explode_outer(find_descendants("node", "signature"))
    )


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return with_columns(joined, component="coalesce(component, doc_id)")


def _with_most_frequent_head(nodes: DataFrame) -> DataFrame:
    """Pair each document with its most frequent ``head`` other than itself, requiring at least two shared nodes."""
    head_counts = aggregate(
        nodes.filter("doc_id != head"),
        ["doc_id", "n_shingles", "head"],
        times="count(*)",
    )
    return aggregate(
        head_counts.filter("times > 1"),
        ["doc_id", "n_shingles"],
        head="min(struct(-times, head)).head",
    )


def assign_cells_by_head(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Batch ``members`` (``doc_id``, ``n_shingles``, ``head``) so each is in one ``cell``, which starts with its head.

    Cells are built within partitions, so a large cluster is never shuffled into one task. The head's text is later
    copied once per cell instead of once per member.
    """
    capacity = config.cell_shingles
    min_load = math.ceil(config.cell_shingles / config.cell_documents)

    def build_cells(batches: Batches) -> Batches:
        for batch in batches:
            ids, sizes, heads = (
                batch[name].to_numpy() for name in ("doc_id", "n_shingles", "head")
            )
            buckets = lengths_to_offsets(np.maximum(sizes, min_load))[:-1] // capacity
            starts = np.flatnonzero(run_start_mask(heads) | run_start_mask(buckets))
            offsets = lengths_to_offsets(np.diff(starts, append=len(ids)) + 1)
            yield pa.record_batch(
                [
                    pa.ListArray.from_arrays(
                        offsets, np.insert(ids, starts, heads[starts])
                    )
                ],
                ["cell"],
            )

    return members.sortWithinPartitions("head", "doc_id").mapInArrow(
        build_cells, "cell array<bigint>"
    )


def _build_leaf_tiles(
    nodes: DataFrame, sets: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Split oversized nodes into leaves and return the ``members`` of each leaf tile.

    Documents outside a node's largest component go in the first (outer) blocks, and that component in the remaining
    (inner) blocks. A tile pairs two blocks, at least one of them outer, so any two unconnected documents share a tile.
    """
    load = f"greatest(n_shingles, {math.ceil(config.block_shingles / config.block_documents)})"
    members = nodes.join(
        project(
            sets, "doc_id", "component", load=f"least({load}, {config.block_shingles})"
        ),
        "doc_id",
    )
    signatures = sets.select("doc_id", "signature")
    leaves = []
    for descent in count(1):
        multi_component = materialize(_filter_multi_component_nodes(members, config))
        is_oversized = col("outer_blocks") > config.leaf_blocks
        if (
            descent >= config.max_descents
            or not multi_component.filter(is_oversized).count()
        ):
            leaves.append(multi_component)
            break
        leaves.append(multi_component.filter(~is_oversized))
        oversized = (
            multi_component.filter(is_oversized)
            .select(members.columns)
            .join(signatures, "doc_id")
        )
        members = _descend_paths(oversized, config.branches, config.levels).drop(
            "signature"
        )
    outer, inner = (
        f"pmod(xxhash64(doc_id), {blocks})"
        for blocks in ("outer_blocks", "inner_blocks")
    )
    blocks = with_columns(
        union_all(leaves),
        block=f"if(component = largest, outer_blocks + {inner}, {outer})",
    )
    paired_blocks = "array_remove(sequence(0, outer_blocks + if(component = largest, 0, inner_blocks) - 1), block)"
    replicated = with_columns(
        blocks.join(signatures, "doc_id"), partner=f"explode({paired_blocks})"
    )
    tile_keys = ["node", "least(block, partner)", "greatest(block, partner)"]
    return aggregate(
        replicated,
        tile_keys,
        members="collect_list(struct(doc_id, component, signature))",
    ).select("members")


def _filter_multi_component_nodes(
    members: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Keep members of multi-component nodes, adding the ``largest`` component and the inner and outer block counts."""
    component_loads = aggregate(members, ["node", "component"], load="sum(load)")
    node_stats = aggregate(
        component_loads,
        ["node"],
        largest="max(struct(load, component)).component",
        inner_blocks=f"ceil(max(load) / {config.block_shingles})",
        outer_blocks=f"ceil((sum(load) - max(load)) / {config.block_shingles})",
    )
    return lookup_join(
        members, node_stats.filter("outer_blocks > 0"), ["node"], "inner"
    )


def _find_candidate_cells(tiles: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Compare all signature pairs in each tile. Each ``cell`` lists documents connected by cross-component matches."""
    min_agreement = config.min_agreement

    def compare_signatures(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids, components, signatures = batch["members"].flatten().flatten()
            ids, component_ids, tokens, cells = (
                doc_ids.to_numpy(),
                components.to_numpy(),
                signature_matrix(signatures),
                set(),
            )
            for start, end in pairwise(
                lengths_to_offsets(batch["members"].value_lengths().to_numpy())
            ):
                tile = tokens[start:end]
                adjacency = component_ids[start:end, None] != component_ids[start:end]
                for row in range(0, len(tile), 32):
                    adjacency[row : row + 32] &= (
                        tile[row : row + 32, None] == tile
                    ).sum(2, np.uint8) >= min_agreement
                if adjacency.any():
                    labels = dense_connected_components(adjacency)
                    cells.update(
                        tuple(sorted(ids[start:end][labels == label]))
                        for label in set(labels[adjacency.any(axis=1)])
                    )
            yield pa.record_batch(
                [pa.array(list(cells), pa.list_(pa.int64()))], ["cell"]
            )

    return tiles.mapInArrow(compare_signatures, "cell array<bigint>").distinct()


def _verify_candidate_links(
    cells: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Check exact Jaccard similarity within each ``cell`` and link each document to its component's smallest id."""
    shingle_words = config.shingle_words
    percent = config.percent

    def verify_cells(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids, cell_texts = batch["members"].flatten().flatten()
            ids = doc_ids.to_numpy()
            sets = iter_shingle_sets(cell_texts, shingle_words)
            min_ids = ids.copy()
            for start, end in pairwise(
                lengths_to_offsets(batch["members"].value_lengths().to_numpy())
            ):
                intersection = intersection_sizes(list(islice(sets, end - start)))
                union = (
                    intersection.diagonal()[:, None]
                    + intersection.diagonal()
                    - intersection
                )
                min_ids[start:end] = ids[
                    start
                    + dense_connected_components(100 * intersection >= percent * union)
                ]
            yield pa.record_batch(
                [ids[min_ids < ids], min_ids[min_ids < ids]], ["high", "low"]
            )

    members = project(
        cells, key="unhex(md5(string(cell)))", doc_id="explode(cell)"
    ).join(texts, "doc_id")
    grouped = aggregate(
        members, ["key"], members="sort_array(collect_set(struct(doc_id, text)))"
    )
    return grouped.select("members").mapInArrow(verify_cells, "high bigint, low bigint")
