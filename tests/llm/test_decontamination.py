"""Tests for benchmark decontamination against a brute-force comparison of every window with every item."""

import random
import re
from collections import Counter

import pytest

from mixlake.llm import queries
from mixlake.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_benchmark_items,
)
from mixlake.llm.tables import (
    BROADCAST_ROWS_SETTING,
    read_corpus_table,
    apply_bloom_filter,
)
from mixlake.operators.frames import create_local_df
from tests.comparing import collect_rows
from tests.llm.texts import make_documents, generate_text, table
from tests.shuffles import collect_shuffle_metrics


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))]


def brute_force_overlaps(texts, items):
    item_frequency = Counter(
        shingle for item in items for shingle in set(shingles(item))
    )

    def sum_weights(shingle_set):
        return sum(
            max(9 - max(item_frequency[shingle], 1).bit_length(), 1)
            for shingle in shingle_set
        )

    overlaps = {}
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, item in enumerate(map(shingles, items)):
            windows = (
                set(doc_shingles[i : i + len(item)])
                for i in range(max(len(doc_shingles) - len(item), 0) + 1)
            )
            candidates = (
                (window for window in windows if not window.isdisjoint(item))
                if set(item) & set(doc_shingles)
                else []
            )
            max_similarity = max(
                (
                    sum_weights(window & set(item)) / sum_weights(window | set(item))
                    for window in candidates
                ),
                default=0,
            )
            if max_similarity >= 0.75:
                overlaps[doc_id, item_id] = max_similarity
    return overlaps


def test_matches_brute_force_on_copies_edits_and_edge_cases(spark):
    shared_prefix = "which of the following statements about this passage is true"
    items = [
        generate_text(15, 0),
        generate_text(58, 1),
        generate_text(90, 2),
        "Tiny item",
        None,
        "",
        "?!",
    ]
    items += [f"{shared_prefix} {generate_text(12, 10 + seed)}" for seed in range(4)]
    edited = " ".join(
        "changed" if position == 40 else word
        for position, word in enumerate(items[2].split())
    )
    texts = [
        f"{generate_text(40, 20)} {items[0]} {generate_text(40, 21)}",
        items[1].upper().replace(" ", "!! "),
        f"{generate_text(9, 22)} {edited} {generate_text(9, 23)} {items[0]} {items[0]}",
        " ".join(items[1].split()[:52]),
        f"{generate_text(30, 24)} {' '.join(items[2].split()[:40])} {generate_text(90, 25)}",
        f"{shared_prefix} {generate_text(30, 26)}",
        f"{generate_text(30_000, 27)} {items[8]}",
        *("tiny, ITEM", "a tiny item in a longer text", None, "", "..."),
    ]
    docs = make_documents(spark, texts)
    benchmark = table(spark, [*enumerate(items), (0, items[0]), (None, "x")], "item_id")
    matches = collect_rows(find_benchmark_items(docs.union(docs), benchmark))
    expected = brute_force_overlaps(texts, items)
    assert sorted(expected) == sorted(row[:2] for row in matches)
    assert sorted(expected) == [(0, 0), (1, 1), (2, 0), (2, 2), (3, 1), (6, 8), (7, 3)]
    assert {row[:2]: row[2] for row in matches} == pytest.approx(expected)
    assert (0, 0, 1.0, 40, 0) in matches


@pytest.mark.parametrize(
    "search", [DecontaminationConfig(), DecontaminationConfig(radius=3, blocks=4)]
)
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, search):
    rng, rows = random.Random(0), []
    evenly_spaced_bits = [64 * i // search.radius for i in range(search.radius)]
    for flipped_bits in [
        evenly_spaced_bits,
        *(rng.sample(range(64), search.radius) for _ in range(300)),
    ]:
        fingerprint = rng.getrandbits(64)
        rows += [
            (value - 2**63,)
            for value in (
                fingerprint,
                fingerprint ^ sum(1 << bit for bit in flipped_bits),
            )
        ]
    key_exprs = search.block_keys(0), search.block_keys(search.radius // search.blocks)
    block_keys = collect_rows(
        create_local_df(spark, rows, "fingerprint bigint")
        .selectExpr(*key_exprs)
        .toDF("probed", "filed")
    )
    assert all(
        set(window[0]) & set(item[1])
        for window, item in zip(block_keys[::2], block_keys[1::2], strict=True)
    )


def test_drops_contaminated_documents_with_broadcast_disabled(spark, configure):
    configure({BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    item = generate_text(20, 1)
    docs = table(
        spark,
        [(1, f"{generate_text(20, 2)} {item}"), (2, generate_text(20, 3)), (3, None)],
    )
    clean_docs = drop_contaminated(docs, table(spark, [(1, item)], "item_id"))
    assert sorted(collect_rows(clean_docs)) == collect_rows(docs)[1:]


def test_finds_item_at_any_offset(spark):
    item, offsets = generate_text(20, 1), range(135)
    docs = make_documents(
        spark,
        [
            f"{generate_text(offset, 2)} {item} {generate_text(offset % 3, 3)}"
            for offset in offsets
        ],
    )
    short_doc_with_same_id = table(spark, [(134, generate_text(8, 4))])
    matches = find_benchmark_items(
        docs.union(short_doc_with_same_id), table(spark, [(7, item)], "item_id")
    )
    assert sorted(collect_rows(matches)) == [
        (offset, 7, 1.0, offset, 0) for offset in offsets
    ]


def test_clean_texts_are_not_shuffled_with_broadcast_disabled(spark, configure):
    configure({BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    item = generate_text(20, 1000)
    docs = make_documents(
        spark, [item, *(generate_text(30, seed) for seed in range(200))]
    )
    matches = find_benchmark_items(docs, table(spark, [(7, item)], "item_id"))
    assert [
        row_count
        for columns, row_count in collect_shuffle_metrics(matches)
        if "text" in columns
    ] == [1]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(4_000_000).selectExpr(
        "xxhash64(id) AS shingle", "id < 3000000 AS is_wanted"
    )
    passed_counts = dict(
        collect_rows(
            apply_bloom_filter(df, df.filter("is_wanted"), "shingle")
            .groupBy("is_wanted")
            .count()
        )
    )
    assert passed_counts[True] == 3_000_000
    assert passed_counts[False] < 0.025 * 1_000_000


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        collect_rows(
            find_benchmark_items(
                make_documents(spark, ["some text"]), table(spark, [], "item_id")
            )
        )
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    texts, items = (dict(row[:2] for row in collect_rows(df)) for df in tables)
    contaminated_ids = {
        i
        for i, text in texts.items()
        if any(item.lower() in text.lower() for item in items.values())
    }
    actual = collect_rows(queries.decontamination(spark, data_dir))
    assert len(actual) == len(texts)
    assert contaminated_ids == {row[0] for row in actual if row[1]} != set()
