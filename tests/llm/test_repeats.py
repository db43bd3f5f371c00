"""Check the run-length index and repeated-substring removal against brute-force implementations."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from mixlake.llm import queries
from mixlake.llm.chunks import TextChunk
from mixlake.llm.repeats import RepeatSearchConfig, remove_repeats
from mixlake.llm.run_length_index import RunLengthIndex, suffix_array
from mixlake.llm.tables import BROADCAST_ROWS_SETTING, read_corpus_table
from tests.comparing import collect_rows
from tests.llm.texts import make_documents, generate_text, table


def brute_force_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + window])
        for text in texts
        for i in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                repeat_mask[i : i + window] = b"x" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", repeat_mask)
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    b
                    for b, is_repeat in zip(text, repeat_mask, strict=True)
                    if not is_repeat
                ),
            )
        )
    return sorted(results, key=repr)


@pytest.mark.parametrize("seed", range(25))
def test_index_bwt_and_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    texts = [
        bytes(rng.choices(b"a\nb\0"[: 1 + seed % 4], k=rng.randrange(40)))
        for _ in range(rng.randint(1, 5))
    ]
    index = RunLengthIndex.build(TextChunk(texts))
    symbols = [
        s
        for i, text in enumerate(texts)
        for s in (*(byte + len(texts) for byte in text), i)
    ]
    suffix_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        symbols[start - 1] for start in suffix_order
    ]

    def common_prefix_length(a, b):
        return next(
            n
            for n, (x, y) in enumerate(zip(symbols[a:], symbols[b:], strict=False))
            if x != y
        )

    longest_matches = [
        max((common_prefix_length(a, b) for b in suffix_order if b != a), default=0)
        for a in range(len(symbols))
    ]
    assert index.matching_statistics().tolist() == longest_matches


def test_duplicate_texts_add_few_runs():
    text = generate_text(300, 0).encode()
    single_index, duplicated_index = (
        RunLengthIndex.build(TextChunk([text] * copies)) for copies in (1, 50)
    )
    assert len(duplicated_index.lengths) <= len(single_index.lengths) + 50


def test_suffix_array_handles_input_too_large_for_rank_packing():
    symbols = np.append(np.random.default_rng(0).integers(1, 200, 2**21 + 5), 0)
    suffix_order = suffix_array(symbols)
    data = symbols.astype(np.uint8).tobytes()
    assert len(np.unique(suffix_order)) == len(suffix_order)
    assert all(
        data[a : a + 20] < data[b : b + 20]
        for a, b in zip(suffix_order[:-1:7], suffix_order[1::7], strict=True)
    )


def test_handles_edge_case_rows_and_window_length_repeats(spark):
    a, b, c, long_text = (
        generate_text(count, seed) for seed, count in enumerate([60, 60, 80, 60_000])
    )
    texts = [
        None,
        "",
        "short",
        "short",
        f"1{a[:200]}2",
        f"3{a[:200]}4",
        f"5{b[:199]}6",
        f"7{b[:199]}8",
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "é" * 3000,
        c[:150],
        c[150:300],
        c[:300],
        long_text + long_text[1000:1300],
    ]
    rows = [
        *enumerate(texts),
        (50, generate_text(50, 7)),
        (50, generate_text(50, 7)),
        (50, generate_text(50, 8)),
        (None, "é" * 150 + "è"),
    ]
    assert sorted(
        collect_rows(remove_repeats(table(spark, rows))), key=repr
    ) == brute_force_repeats(rows, 200)


def test_splitting_skewed_anchors_finds_all_repeats(spark, configure):
    configure({BROADCAST_ROWS_SETTING: 0})
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a", "b", "c", "a common line "], k=rng.randrange(40)))
        for _ in range(120)
    ]
    result_df = remove_repeats(
        make_documents(spark, texts), RepeatSearchConfig(window=24, anchor=8, crowd=3)
    )
    assert sorted(collect_rows(result_df), key=repr) == brute_force_repeats(
        list(enumerate(texts)), 24
    )


def test_texts_are_shuffled_once_with_broadcast_disabled(spark, configure, tmp_path):
    configure({BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        (seed, generate_text(80, seed) + generate_text(80, 100 + seed % 3))
        for seed in range(9)
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = remove_repeats(read_corpus_table(spark, str(tmp_path), "documents"))
    assert {row.doc_id: row.kept for row in result_df.collect()} == {
        row[0]: row[3] for row in brute_force_repeats(rows, 200)
    }
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text#", plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeats(make_documents(spark, []))) == []


def test_query_hashes_deduplicated_text(spark, datasets):
    dataset_dir = str(datasets / "sf0.001")
    reference_rows = brute_force_repeats(
        collect_rows(
            read_corpus_table(spark, dataset_dir, "documents").select("doc_id", "text")
        ),
        200,
    )
    expected = [
        (
            i,
            n,
            n - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for i, n, spans, deduplicated in reference_rows
    ]
    assert sorted(collect_rows(queries.repeated_strings(spark, dataset_dir))) == sorted(
        expected
    )
