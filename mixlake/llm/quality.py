"""Weakly supervised text quality classifier that requires no labelled data.

Overlapping heuristics vote on every document. Expectation-maximisation estimates their accuracies from the votes
across the corpus, and the resulting probabilistic labels train a linear model on hashed features. The model uses
words and word shapes as well as the metrics behind the votes, so it can generalise beyond the heuristic thresholds.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from mixlake.llm.chunks import (
    WHITESPACE,
    TextChunk,
    RollingHash,
    byte_lookup_table,
    iter_chunks,
    mix64,
    make_text_udf,
    run_start_mask,
)
from mixlake.llm.label_model import LabelModel
from mixlake.llm.training import (
    SparseMatrix,
    balanced_sample,
    fit_logistic,
    sigmoid,
    sparse_vstack,
)

NUM_BUCKETS = 2**17


class Heuristic(NamedTuple):
    """Labelling rule that votes -1 if ``measure`` exceeds ``limit``, +1 otherwise, and abstains below ``min_words``."""

    measure: str
    limit: float
    min_words: int


HEURISTICS = (
    Heuristic("symbols_per_word", 0.35, 4),
    Heuristic("punctuation_share", 0.22, 20),
    Heuristic("non_letter_share", 0.50, 40),
    Heuristic("capital_share", 0.45, 4),
    Heuristic("odd_ending_share", 0.30, 4),
    Heuristic("bare_mark_share", 0.25, 8),
    Heuristic("top_word_share", 0.25, 16),
    Heuristic("stutter_share", 0.30, 4),
    Heuristic("near_repeat_share", 0.35, 8),
    Heuristic("repeated_pair_share", 0.55, 8),
)

# Prior: each heuristic accepts nearly all high-quality text but detects only some kinds of low-quality text.
_DEFAULT_LABEL_MODEL = LabelModel(
    0.85, np.full(len(HEURISTICS), 0.99), np.full(len(HEURISTICS), 0.35)
)

# Treat non-ASCII bytes as letters so that non-Latin scripts are not counted as symbols.
_IS_LETTER = byte_lookup_table([*string.ascii_letters.encode(), *range(128, 256)])
_IS_UPPERCASE = byte_lookup_table(string.ascii_uppercase.encode())
_IS_PUNCTUATION = ~(_IS_LETTER | byte_lookup_table(WHITESPACE + string.digits.encode()))
_IS_SYMBOL = _IS_PUNCTUATION & ~byte_lookup_table(b".,;:?'\"()-")
_SHAPE_TRANSLATION = bytes.maketrans(
    (string.ascii_letters + string.digits).encode(), b"a" * 26 + b"A" * 26 + b"0" * 10
)
_SHAPE_LOOKUP = np.frombuffer(_SHAPE_TRANSLATION[:128] + b"a" * 128, np.uint8).astype(
    np.uint64
)
_TEXT_INDEX_SHIFT = np.uint64(40)


class _TextStats:
    """Word hashes and quality metrics for each text in a chunk."""

    def __init__(self, chunk: TextChunk) -> None:
        data, (starts, ends) = chunk.data, chunk.words()
        first = data[starts]
        penultimate = data[np.maximum(ends - 2, starts)]
        last = data[ends - 1]
        self.owner = chunk.owners(starts)
        self.n_words = np.bincount(self.owner, minlength=len(chunk))
        self.words = RollingHash(data).of(starts, ends)
        self.shapes = (
            _SHAPE_LOOKUP[first] << 16
            | _SHAPE_LOOKUP[penultimate] << 8
            | _SHAPE_LOOKUP[last]
        )
        word_keys = self._within_text(self.words)
        repeat_masks = [self._echo(word_keys, lag) for lag in (1, 2, 3)]
        n_letters = chunk.totals(_IS_LETTER.take(data))
        n_nonspace = np.bincount(self.owner, ends - starts, len(chunk))
        self.measures = {
            "symbols_per_word": chunk.totals(_IS_SYMBOL.take(data))
            / np.maximum(self.n_words, 1),
            "punctuation_share": chunk.totals(_IS_PUNCTUATION.take(data))
            / np.maximum(n_nonspace, 1),
            "non_letter_share": 1 - n_letters / np.maximum(n_nonspace, 1),
            "capital_share": chunk.totals(_IS_UPPERCASE.take(data))
            / np.maximum(n_letters, 1),
            "odd_ending_share": self._share(_IS_SYMBOL[last] & _IS_SYMBOL[penultimate]),
            "bare_mark_share": self._share(
                _IS_PUNCTUATION[first]
                & _IS_PUNCTUATION[penultimate]
                & _IS_PUNCTUATION[last]
            ),
            "top_word_share": self._top_share(word_keys),
            "stutter_share": self._share(repeat_masks[0]),
            "near_repeat_share": self._share(
                repeat_masks[0] | repeat_masks[1] | repeat_masks[2]
            ),
            "repeated_pair_share": self._share(
                ~run_start_mask(np.sort(self._within_text(self._pairs())))
            ),
        }

    def _within_text(self, hashes: np.ndarray) -> np.ndarray:
        """Prefix hashes with the text index so that keys match only within a text and sort by text first."""
        return self.owner.astype(np.uint64) << _TEXT_INDEX_SHIFT | hashes >> (
            64 - _TEXT_INDEX_SHIFT
        )

    def _pairs(self) -> np.ndarray:
        return self.words + np.where(
            run_start_mask(self.owner), np.uint64(0), mix64(np.roll(self.words, 1))
        )

    @staticmethod
    def _echo(keys: np.ndarray, lag: int) -> np.ndarray:
        is_repeat = np.zeros(len(keys), bool)
        is_repeat[lag:] = keys[lag:] == keys[:-lag]
        return is_repeat

    def _share(self, word_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owner[word_mask], minlength=len(self.n_words)
        ) / np.maximum(self.n_words, 1)

    def _top_share(self, word_keys: np.ndarray) -> np.ndarray:
        run_starts = np.flatnonzero(run_start_mask(np.sort(word_keys)))
        max_counts = np.zeros_like(self.n_words)
        np.maximum.at(
            max_counts,
            self.owner[run_starts],
            np.diff(run_starts, append=len(word_keys)),
        )
        return max_counts / np.maximum(self.n_words, 1)

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per heuristic."""
        cols = [
            np.where(self.measures[h.measure] > h.limit, -1, 1)
            * (self.n_words >= h.min_words)
            for h in HEURISTICS
        ]
        return np.column_stack(cols)

    def features(self) -> SparseMatrix:
        """Return hashed features per text: relative word and word shape frequencies, plus binned length and metrics."""
        bins = [np.zeros_like(self.n_words), np.log2(1 + self.n_words).clip(max=6)]
        for metric, limit, min_words in HEURISTICS:
            bins.append(
                np.where(
                    self.n_words >= min_words,
                    np.ceil(2 * self.measures[metric] / limit).clip(1, 3),
                    0,
                )
            )
        bin_keys = np.concatenate(
            [
                bin_ids.astype(np.uint64) << 8 | np.uint64(i)
                for i, bin_ids in enumerate(bins)
            ]
        )
        word_weights = 1 / self.n_words[self.owner]
        text_idx = np.arange(len(self.n_words))
        return SparseMatrix(
            np.concatenate([self.owner, self.owner, np.tile(text_idx, len(bins))]),
            (
                np.concatenate([self.words, mix64(self.shapes), mix64(bin_keys)])
                & np.uint64(NUM_BUCKETS - 1)
            ).astype(np.int64),
            np.concatenate([word_weights, word_weights, np.ones(len(bin_keys))]),
            (len(text_idx), NUM_BUCKETS),
        )


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier with estimated ``HEURISTICS`` accuracies and one coefficient per feature hash bucket."""

    labellers: LabelModel
    coefficients: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality, or 0 if it is null or has no words."""
        return make_text_udf(self._scores, "double")(text)

    def _scores(self, chunk: TextChunk) -> np.ndarray:
        stats = _TextStats(chunk)
        return sigmoid(stats.features().times(self.coefficients)) * (stats.n_words > 0)


def estimate_accuracies(docs: DataFrame) -> LabelModel:
    """Estimate the accuracy of each rule in ``HEURISTICS`` from the votes on all ``docs``."""
    powers_of_three = 3 ** np.arange(len(HEURISTICS))
    encode_votes = make_text_udf(
        lambda chunk: (_TextStats(chunk).votes() + 1) @ powers_of_three, "bigint"
    )
    pattern_counts = (
        docs.select(encode_votes(col("text")).alias("pattern"))
        .groupBy("pattern")
        .count()
    )
    patterns, counts = (
        np.array(sorted(pattern_counts.collect()), np.int64).reshape(-1, 2).T
    )
    return _DEFAULT_LABEL_MODEL.refined(
        patterns[:, None] // powers_of_three % 3 - 1, counts
    )


def fit_quality_model(
    docs: DataFrame, max_training_bytes: int = 16 * 2**20
) -> QualityModel:
    """Estimate heuristic accuracies on all ``docs``, then train on a sample of at most ``max_training_bytes``.

    If there is no training text, the model scores every text that contains words as 0.5.
    """
    label_model = estimate_accuracies(docs)
    sample = balanced_sample(
        docs.select("doc_id", "text", lit(0).alias("label")), max_training_bytes
    )
    if not sample.texts:
        return QualityModel(label_model, np.zeros(NUM_BUCKETS))
    blocks, labels = [], []
    for stats in map(_TextStats, iter_chunks(sample.texts)):
        blocks.append(sparse_vstack([stats.features()]))
        labels.append(label_model.posterior(stats.votes()))
    targets = np.concatenate(labels)
    return QualityModel(
        label_model,
        fit_logistic(
            sparse_vstack(blocks), targets, np.ones(len(targets)), 0.1 / len(targets)
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a quality ``score`` and a ``kept`` flag to ``docs``, replacing any existing columns with those names.

    Returns one row per input row, including duplicates. Text is never truncated. ``kept`` is true when the score is at
    least ``threshold``.
    """
    return docs.withColumn("score", model.score(col("text"))).withColumn(
        "kept", col("score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` flags as ``kept``, preserving the input schema."""
    return docs.filter(model.score(col("text")) >= threshold)
