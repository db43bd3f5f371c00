"""Batch tokenization with a pretrained tokenizer in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from mixlake.llm.chunks import lengths_to_offsets

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_ENCODE_BATCH_BYTES = 2**14
_PART_BYTES = 2**22
_MAX_CACHED_WORDS = 400_000

# Config of tokenizers that lowercase, drop whitespace and never merge a run of letters with the characters after it.
_WORDWISE_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Latin-1 letters followed by optional punctuation.
_PLAIN_WORD_PATTERN = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-&(-/:;?]*)$"


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read the tokenizer JSON file ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def _split_by_size(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Split ``texts`` into batches of about ``batch_bytes`` bytes, keeping each text intact."""
    batch_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // batch_bytes
    )
    _, starts, counts = np.unique(batch_ids, return_index=True, return_counts=True)
    return map(texts.slice, starts, counts)


def _encode_in_batches(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Return the token ids of each text, using small batches because ``Encoding`` objects use a lot of memory."""
    id_batches = [pa.array([], _TOKEN_IDS_TYPE)]
    for batch in _split_by_size(texts, _ENCODE_BATCH_BYTES):
        encodings = tokenizer.encode_batch_fast(
            batch.to_pylist(), add_special_tokens=False
        )
        id_batches.append(
            pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(id_batches)


class _WordCache:
    """Encodes distinct words through a bounded cache. There is no eviction, as frequent words tend to appear early."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def __call__(self, words: pa.Array) -> pa.Array:
        positions = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, _encode_in_batches(self._tokenizer, misses)])
        if len(self._words) < _MAX_CACHED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)


def _encode_deduplicated(
    encode: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    dict_encoded = texts.dictionary_encode()
    return encode(dict_encoded.dictionary).take(dict_encoded.indices)


def _concat_lists(lists: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.LargeListArray.from_arrays(
        lists.offsets.to_numpy()[group_offsets], lists.values
    )


def _is_wordwise(tokenizer_json: str) -> bool:
    settings = json.loads(tokenizer_json)
    added_tokens = [token["content"] for token in settings["added_tokens"]]
    only_tags = all(
        token.startswith("<") and token.split() == [token] for token in added_tokens
    )
    return only_tags and all(
        settings[name] == value for name, value in _WORDWISE_SETTINGS.items()
    )


class Encoder:
    """Produces the same ids as the underlying tokenizer, without added special tokens, truncation or padding.

    If the tokenizer encodes each word independently, repeated words are served from a cache.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._wordwise = _is_wordwise(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        stem_tokenizer = Tokenizer(self._tokenizer.model)
        stem_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._stems, self._rests = _WordCache(stem_tokenizer), _WordCache(
            self._tokenizer
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield batches with one list of token ids per text. Null texts produce empty lists."""
        for batch in _split_by_size(texts.fill_null(""), _PART_BYTES):
            if self._wordwise:
                words = pc.ascii_split_whitespace(batch)
                yield _concat_lists(
                    _encode_deduplicated(self._words, words.values),
                    words.offsets.to_numpy(),
                )
            else:
                yield _encode_in_batches(self._tokenizer, batch)
            pa.default_memory_pool().release_unused()

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode words, splitting plain ones into a lowercased stem, which needs no normalization, and punctuation."""
        stems, suffixes = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        stem_ids = _encode_deduplicated(self._stems, pc.utf8_lower(stems).fill_null(""))
        suffix_ids = _encode_deduplicated(self._rests, pc.coalesce(suffixes, words))
        interleaved = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        return _concat_lists(
            pa.concat_arrays([stem_ids, suffix_ids]).take(interleaved),
            np.arange(0, 2 * len(words) + 1, 2),
        )
