"""Bag-of-subwords toxicity classifier.

Each character n-gram of a word, including its boundaries, is hashed to an embedding. A text is represented by the mean
of its n-gram embeddings, which feeds a linear softmax layer; both are trained jointly. An unseen misspelling still
shares most n-grams, and therefore most embeddings, with the intended word.

Toxic texts consist mostly of ordinary words. To avoid overfitting to those on a small training set, only n-grams that
are significantly associated with the label get an embedding; all others contribute zero to the mean.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from mixlake.llm.chunks import (
    TextChunk,
    byte_lookup_table,
    iter_chunks,
    make_text_udf,
    run_start_mask,
)
from mixlake.llm.training import (
    Adam,
    SparseMatrix,
    balanced_sample,
    sample_by_labels,
    softmax,
    sparse_vstack,
)

NGRAM_BYTES = range(3, 8)
BUCKET_BITS = 21

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_IS_WORD_BYTE = byte_lookup_table(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
_CASE_FOLD_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8) * _IS_WORD_BYTE

# Feature selection: the cap on an n-gram's count per text, and its minimum lift in toxic over clean texts.
_MAX_COUNT_PER_TEXT = 6
_MIN_LIFT = 10

# Lower bound on the mean's denominator, so that one spurious n-gram cannot dominate the score of a short text.
_MIN_BAG_SIZE = 400

# Rescales the mean to the magnitude of the embeddings when 1% of a bag's n-grams have one.
_MEAN_SCALE = 100


def _hash_subwords(chunk: TextChunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each n-gram length, the hash bucket at every byte offset and a mask of n-grams within one word."""
    size = len(chunk.data)
    symbols = np.pad(_CASE_FOLD_TABLE.take(chunk.data), (1, max(NGRAM_BYTES)))
    hashes = np.ones(size, np.uint32)
    within_word = np.ones(size, bool)
    for length in range(1, max(NGRAM_BYTES) + 1):
        hashes += symbols[length - 1 : length - 1 + size]
        hashes *= _HASH_MULTIPLIER
        if length > 2:
            within_word = within_word & (symbols[length - 2 : length - 2 + size] > 0)
        if length in NGRAM_BYTES:
            yield hashes >> (32 - BUCKET_BITS), within_word


def _build_ngram_features(
    chunk: TextChunk, slots: np.ndarray, vocab_size: int
) -> SparseMatrix:
    """Build the scaled n-gram frequencies of each text. ``slots`` maps hash buckets to 1-based vocabulary ids."""
    rows = []
    columns = []
    ngrams_per_byte = np.zeros(len(chunk.data), np.uint8)
    for buckets, within_word in _hash_subwords(chunk):
        vocab_ids = slots.take(buckets) * within_word
        positions = np.flatnonzero(vocab_ids > 0)
        rows.append(chunk.owners(positions))
        columns.append(vocab_ids[positions].astype(np.int64) - 1)
        ngrams_per_byte += within_word
    text_ids = np.concatenate(rows)
    weights = _MEAN_SCALE / np.maximum(chunk.totals(ngrams_per_byte), _MIN_BAG_SIZE)
    return SparseMatrix(
        text_ids, np.concatenate(columns), weights[text_ids], (len(chunk), vocab_size)
    )


def _count_ngrams(texts: Collection[bytes]) -> np.ndarray:
    """Count n-gram occurrences per hash bucket, capped at ``_MAX_COUNT_PER_TEXT`` for each text."""
    counts = np.zeros(2**BUCKET_BITS, np.int64)
    for chunk in iter_chunks(texts):
        text_keys = np.repeat(np.arange(len(chunk)) << BUCKET_BITS, chunk.lengths + 1)
        pairs = np.sort(
            np.concatenate(
                [
                    (text_keys | buckets)[within_word]
                    for buckets, within_word in _hash_subwords(chunk)
                ]
            )
        )
        run_starts = np.flatnonzero(run_start_mask(pairs))
        np.add.at(
            counts,
            pairs[run_starts] & (2**BUCKET_BITS - 1),
            np.diff(run_starts, append=len(pairs)).clip(max=_MAX_COUNT_PER_TEXT),
        )
    return counts


def _select_discriminative_buckets(
    toxic: Collection[bytes], clean: Collection[bytes], limit: int
) -> np.ndarray:
    """Select up to ``limit`` buckets that are much more frequent in toxic than in clean texts, most significant first.

    Buckets are ranked by a likelihood-ratio test. The threshold is the score that about one candidate bucket would
    reach by chance, or half the best score if there are too few texts for that.
    """

    def log_likelihood(hits: np.ndarray, n_texts: int) -> np.ndarray:
        total = _MAX_COUNT_PER_TEXT * n_texts
        return sum(
            count * np.log(np.maximum(count, 1) / max(total, 1))
            for count in (hits, total - hits)
        )

    toxic_counts = _count_ngrams(toxic)
    clean_counts = _count_ngrams(clean)
    buckets = np.flatnonzero(
        toxic_counts * len(clean) > _MIN_LIFT * clean_counts * len(toxic)
    )
    a = toxic_counts[buckets]
    b = clean_counts[buckets]
    llr = (
        log_likelihood(a, len(toxic))
        + log_likelihood(b, len(clean))
        - log_likelihood(a + b, len(toxic) + len(clean))
    )
    top_indices = np.argsort(-llr, kind="stable")[:limit]
    return buckets[
        top_indices[
            llr[top_indices] >= min(np.log(1 + len(buckets)), llr.max(initial=0) / 2)
        ]
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of the toxicity classifier.

    ``slots`` maps each hash bucket to its 1-based row in ``vectors``; ``output`` and ``bias`` form the softmax layer.
    """

    slots: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null or empty texts score as having no known n-grams."""
        return make_text_udf(self._scores, "double")(text)

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return (clean, toxic) probabilities per row. The layer is linear, so it can be applied before pooling."""
        return softmax(
            np.column_stack(
                [features.times(logits) for logits in (self.vectors @ self.output).T]
            )
            + self.bias
        )

    def gradients(self, features: SparseMatrix, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to the embeddings, output weights and bias."""
        errors = (self.probabilities(features) - np.eye(2)[labels]) / len(labels)
        ngram_errors = np.column_stack(
            [features.transposed().times(class_errors) for class_errors in errors.T]
        )
        return [
            ngram_errors @ self.output.T,
            self.vectors.T @ ngram_errors,
            errors.sum(axis=0),
        ]

    def _scores(self, chunk: TextChunk) -> np.ndarray:
        return self.probabilities(
            _build_ngram_features(chunk, self.slots, len(self.vectors))
        )[:, 1]


def train_on_texts(
    texts: Sequence[bytes],
    is_toxic: Sequence[bool],
    embedding_dim: int = 8,
    steps: int = 300,
    penalty: float = 0.01,
) -> ToxicityModel:
    """Jointly train the n-gram embeddings and the softmax layer with an L2 ``penalty``."""
    texts_by_class = [
        {text for text, flag in zip(texts, is_toxic, strict=True) if flag == label}
        for label in (True, False)
    ]
    buckets = _select_discriminative_buckets(
        *texts_by_class, limit=np.iinfo(np.uint16).max
    )
    slots = np.zeros(2**BUCKET_BITS, np.uint16)
    slots[buckets] = 1 + np.arange(len(buckets))
    output = np.random.default_rng(0).normal(0, embedding_dim**-0.5, (embedding_dim, 2))
    model = ToxicityModel(
        slots, np.zeros((len(buckets), embedding_dim)), output, np.zeros(2)
    )
    if texts:
        features = sparse_vstack(
            [
                _build_ngram_features(chunk, slots, len(buckets))
                for chunk in iter_chunks(texts)
            ]
        )
        labels = np.array(is_toxic, int)
        optimizer = Adam([model.vectors, model.output, model.bias])
        decay = penalty / len(texts)
        for step in range(steps):
            vectors_grad, output_grad, bias_grad = model.gradients(features, labels)
            gradients = [
                vectors_grad + decay * model.vectors,
                output_grad + decay * model.output,
                bias_grad,
            ]
            optimizer.step(gradients, 0.1 * (1 - step / steps))
    return model


def fit_toxicity_model(
    examples: DataFrame,
    label_col: str = "toxic",
    max_training_bytes: int = 32 * 2**20,
    labels: DataFrame | None = None,
) -> ToxicityModel:
    """Train on a sample of at most ``max_training_bytes`` of ``examples``, where a ``label_col`` of 1 means toxic.

    The label column may instead come from a ``labels`` table keyed by ``doc_id``, which avoids joining it to all texts.
    Rows with a null text or a missing or null label are ignored. If no rows remain, every score is 0.5.
    """
    is_toxic = (col(label_col) == 1).alias("label")
    if labels is None:
        return train_on_texts(
            *balanced_sample(
                examples.select("doc_id", "text", is_toxic), max_training_bytes
            )
        )
    return train_on_texts(
        *sample_by_labels(
            examples, labels.select("doc_id", is_toxic), max_training_bytes
        )
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns. ``predicted`` is 1 when ``score >= threshold``.

    All rows are preserved, including duplicates, and texts are never truncated.
    """
    scored = docs.withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
