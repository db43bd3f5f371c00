"""Shared training utilities for lightweight models: size-bounded sampling and gradient descent."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from mixlake.llm.chunks import iter_utf8_bytes
from mixlake.session import materialized

# Per-row overhead added to the text size, so that a byte budget also bounds the row count.
_ROW_OVERHEAD_BYTES = 256
_DRAW_RANGE = 2**52
_SAMPLE_SORT_KEYS = [("place", "ascending"), ("label", "ascending")]


class Sample(NamedTuple):
    """Untruncated texts and their labels, in an order that is independent of the input partitioning."""

    texts: list[bytes]
    labels: list


def balanced_sample(examples: DataFrame, max_bytes: int) -> Sample:
    """Draw a stratified sample of at most ``max_bytes`` from ``examples`` (``doc_id``, ``text``, ``label``).

    Each label gets an equal share of the budget, and any share a rare label leaves unused is redistributed, so a table
    within the budget is sampled in full. Rows with a null text or label, or a text larger than the budget, are
    excluded. Sampling is based on a hash of ``doc_id`` and ``text``, and rows are deduplicated.
    """
    return _as_sample(
        _select_sample_rows(
            examples.select("text", "label", *_size_and_draw()), max_bytes
        )
    )


def sample_by_labels(docs: DataFrame, labels: DataFrame, max_bytes: int) -> Sample:
    """Draw a ``balanced_sample`` of ``docs`` joined to ``labels`` (``doc_id``, ``label``) without shuffling all texts.

    Sampling runs on ids and sizes. The sampled rows, bounded by ``max_bytes``, are then broadcast-joined to the texts.
    """
    texts = docs.select("doc_id", "text", *_size_and_draw())
    with materialized(
        texts.drop("text").join(labels.select("doc_id", "label"), "doc_id")
    ) as labelled:
        sampled = docs.sparkSession.createDataFrame(
            _select_sample_rows(labelled, max_bytes)
        )
    return _as_sample(
        texts.join(broadcast(sampled), ["doc_id", "size", "draw"]).distinct().toArrow()
    )


def _size_and_draw() -> list[Column]:
    draw = pmod(xxhash64("doc_id", "text"), lit(_DRAW_RANGE)) / _DRAW_RANGE
    return [
        (octet_length("text") + _ROW_OVERHEAD_BYTES).alias("size"),
        draw.alias("draw"),
    ]


def _select_sample_rows(df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the sampled rows of ``df``, with a ``place`` column that defines the sample order."""
    df = df.filter(col("size") <= max_bytes)
    label_sizes = df.groupBy("label").agg(F.sum("size")).collect()
    strata = sorted((size, label) for label, size in label_sizes if label is not None)
    fraction, remaining = lit(None), max_bytes
    for i, (size, label) in enumerate(strata):
        quota = min(size, remaining / (len(strata) - i))
        fraction = when(col("label") == label, quota / size).otherwise(fraction)
        remaining = remaining - quota
    ordered = (
        df.withColumn("place", col("draw") / fraction)
        .filter("place < 1")
        .distinct()
        .toArrow()
        .sort_by(_SAMPLE_SORT_KEYS)
    )
    return ordered[
        : int(
            np.searchsorted(np.cumsum(ordered["size"].to_numpy()), max_bytes, "right")
        )
    ]


def _as_sample(table: pa.Table) -> Sample:
    ordered = table.sort_by(_SAMPLE_SORT_KEYS)
    return Sample(list(iter_utf8_bytes(ordered["text"])), ordered["label"].to_pylist())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to a probability distribution."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """Adam optimizer: gradient descent with an adaptive step size per parameter. Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient descent update to each parameter."""
        self._steps += 1
        corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-10)


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sparse_vstack(blocks: Sequence[SparseMatrix]) -> SparseMatrix:
    """Stack ``blocks`` vertically, summing duplicate entries within each block."""
    rows, columns, values, n_rows = [], [], [], 0
    for block in blocks:
        flat_indices, inverse = np.unique(
            block.rows.astype(np.int64) * block.shape[1] + block.columns,
            return_inverse=True,
        )
        rows.append((n_rows + flat_indices // block.shape[1]).astype(np.int32))
        columns.append((flat_indices % block.shape[1]).astype(np.int32))
        values.append(
            np.bincount(inverse, block.values, len(flat_indices)).astype(np.float32)
        )
        n_rows += block.shape[0]
    return SparseMatrix(
        *map(np.concatenate, (rows, columns, values)), (n_rows, blocks[0].shape[1])
    )


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    weights: np.ndarray,
    penalty: float,
    steps: int = 150,
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression and return its coefficients. ``targets`` are probabilities."""
    coefficients = np.zeros(features.shape[1])
    optimizer = Adam([coefficients])
    normalized_weights = weights / weights.sum()
    features_t = features.transposed()
    for step in range(steps):
        errors = normalized_weights * (sigmoid(features.times(coefficients)) - targets)
        optimizer.step(
            [features_t.times(errors) + penalty * coefficients],
            0.2 * (1 - step / steps),
        )
    return coefficients
