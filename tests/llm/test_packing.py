"""Tests that token IDs match the reference tokenizer and that sequence packing is lossless and near-optimal."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mixlake.llm import queries
from mixlake.llm.packing import (
    assemble_sequences,
    find_best_subset_sum,
    minimum_slack_bins,
    pack_pieces,
    tokenize_pieces,
)
from mixlake.llm.tables import read_corpus_table
from mixlake.llm.tokens import Encoder, read_tokenizer
from tests.comparing import collect_rows
from tests.llm.texts import make_documents, generate_text, table

CHARACTERS = (
    "aZéÉßÿİΣ中😀1²'.,!-<| \t\n\x0b\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}\N{EN QUAD}\0"
)
FRAGMENTS = [*CHARACTERS, " ", "'s", "'LL", "Word", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.TOKENIZER_FILE)


def reference_token_ids(definition, texts):
    encodings = Tokenizer.from_str(definition).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(0)
    definition = read_tokenizer(name)
    texts = [
        None,
        "",
        " ",
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)),
    ]
    texts += [
        f"{chr(first)}x{chr(last)}"
        for first in range(32, 256)
        for last in (33, 39, 46, 63, first)
    ]
    actual = [
        ids
        for batch in Encoder(definition).encode(pa.array(["x", *texts])[1:])
        for ids in batch.to_pylist()
    ]
    assert actual == reference_token_ids(definition, texts)


@pytest.mark.parametrize("seed", range(30))
def test_best_subset_sum_matches_brute_force(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(3, 40) for _ in range(9)]
    capacity = rng.randrange(90)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    best_subset = find_best_subset_sum(Counter(lengths), sorted(set(lengths)), capacity)
    assert sum(best_subset) == max(total for total in subset_sums if total <= capacity)
    assert Counter(best_subset) <= Counter(lengths)


def test_minimum_slack_uses_fewer_bins_than_best_fit():
    assert list(minimum_slack_bins([3, 3, 2, 2, 2, 2], 7)) == [[3, 2, 2], [3, 2, 2]]
    with pytest.raises(ValueError, match="1 to 7"):
        list(minimum_slack_bins([8], 7))


def test_packed_sequences_preserve_every_piece(spark, definition):
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        generate_text(20_000, 0),
        *(generate_text(seed % 40, seed) for seed in range(200)),
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    pieces = tokenize_pieces(table(spark, rows), definition, 64)
    packed = pack_pieces(pieces.selectExpr("*", "1 AS row", "2 AS offset"), 64, 300)
    actual = Counter()
    for _, length, data, doc_ids, offsets in collect_rows(assemble_sequences(packed)):
        ids = np.frombuffer(data, "<u4")
        assert len(ids) == length <= 64 and offsets[0] == 0
        actual.update(zip(doc_ids, map(tuple, np.split(ids, offsets[1:])), strict=True))
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(definition, [text for _, text in rows]), strict=True
    ):
        ids_with_eos = (*ids, 0)
        expected.update(
            (doc_id, ids_with_eos[start : start + 64])
            for start in range(0, len(ids_with_eos), 64)
        )
    assert actual == expected


def test_empty_input_returns_empty_packing_plan(spark):
    assert collect_rows(queries.build_packing_plan(make_documents(spark, []))) == []


def test_query_packing_is_contiguous_and_near_optimal(spark, data_dir, definition):
    texts = dict(
        collect_rows(
            read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    expected = []
    for doc_id, ids in zip(
        texts, reference_token_ids(definition, texts.values()), strict=True
    ):
        for piece_index, piece in enumerate(
            np.split(np.array([*ids, 0], "<u4"), range(2048, len(ids) + 1, 2048))
        ):
            expected.append(
                (doc_id, piece_index, 2048 * piece_index, len(piece), zlib.crc32(piece))
            )
    actual = collect_rows(queries.sequence_packing(spark, data_dir))
    sequence_lengths = defaultdict(int)
    assert sorted(row[:5] for row in actual) == sorted(expected)
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[5:]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 1
