"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. Filters of several widths are convolved over a window's one-hot encoded
bytes and max-pooled, and a softmax layer outputs a probability per language. The probabilities for a text are the
mean over all its windows, weighted by letter count.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from mixlake.llm.chunks import (
    TextChunk,
    byte_lookup_table,
    iter_chunks,
    make_text_udf,
    concat_ranges,
)
from mixlake.llm.training import Adam, balanced_sample, softmax

UNDETERMINED = "und"
WINDOW_BYTES = 128

_BATCH_WINDOWS = 48
_PAD_BYTE = np.uint8(ord(" "))
_CASE_FOLD_TABLE = np.frombuffer(
    bytes(range(256)).lower().replace(b"\n", b" "), np.uint8
)
_IS_LETTER = byte_lookup_table([*string.ascii_lowercase.encode(), *range(128, 256)])


def _split_into_windows(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into lowercased windows, padding the last. Return the windows and the text index of each."""
    counts = -(-chunk.lengths // WINDOW_BYTES)
    text_idx = np.repeat(np.arange(len(chunk)), counts)
    starts = chunk.offsets[text_idx] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(counts), counts
    )
    padded = np.append(
        _CASE_FOLD_TABLE.take(chunk.data), np.full(WINDOW_BYTES, _PAD_BYTE)
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[starts]
    windows[
        np.arange(WINDOW_BYTES) >= (chunk.offsets[text_idx + 1] - starts)[:, None]
    ] = _PAD_BYTE
    return windows, text_idx


def _convolve(bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return activations by position, window and filter. Convolving one-hot input reduces to summing table lookups."""
    by_position = np.ascontiguousarray(windows.T, np.intp)
    output_length = WINDOW_BYTES - len(bank) + 1
    activations = bank[0].take(by_position[:output_length], axis=0)
    for offset in range(1, len(bank)):
        activations += bank[offset].take(
            by_position[offset : offset + output_length], axis=0
        )
    return activations


@dataclass(frozen=True)
class LanguageModel:
    """CNN classifier: filter ``banks`` per width, indexed by (offset, byte, filter), then a dense output layer."""

    languages: Sequence[str]
    banks: Sequence[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language, ``lang_pred``, and its probability, ``score``.

        Ties are broken alphabetically. Returns ``und`` and 0 if the text is null or has no letters, or if the model
        has no languages.
        """
        unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        predict_udf = make_text_udf(
            self._guesses, "struct<lang_pred: string, score: double>"
        )
        return when(text.rlike(r"\p{L}"), predict_udf(text)).otherwise(unknown)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window."""
        pooled = np.hstack(
            [_convolve(bank, windows).max(axis=0) for bank in self.banks]
        )
        return softmax(pooled @ self.output + self.bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the mean cross-entropy gradients for each filter bank, the output weights and the bias."""
        activations = [_convolve(bank, windows) for bank in self.banks]
        pooled = np.hstack([activation.max(axis=0) for activation in activations])
        logit_grads = softmax(pooled @ self.output + self.bias)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        pool_grads = np.hsplit(logit_grads @ self.output.T, len(self.banks))
        for bank_grad, pool_grad, activation in zip(
            bank_grads, pool_grads, activations, strict=True
        ):
            max_idx = activation.argmax(axis=0)
            filter_idx = np.arange(pool_grad.shape[1])
            for offset, offset_grad in enumerate(bank_grad):
                np.add.at(
                    offset_grad,
                    (np.take_along_axis(windows, max_idx + offset, axis=1), filter_idx),
                    pool_grad,
                )
        return [*bank_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def _guesses(self, chunk: TextChunk) -> pa.Array:
        windows, text_idx = _split_into_windows(chunk)
        totals = np.zeros((len(chunk), len(self.languages)))
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = windows[start : start + _BATCH_WINDOWS]
            weighted_probs = self.probabilities(batch) * _IS_LETTER.take(batch).sum(
                axis=1, keepdims=True
            )
            np.add.at(totals, text_idx[start : start + _BATCH_WINDOWS], weighted_probs)
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9)
        predictions = pa.array(self.languages).take(totals.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    examples: DataFrame,
    label_col: str = "lang",
    kernel_widths: Sequence[int] = (2, 3, 4),
    num_filters: int = 16,
    steps: int = 1000,
    max_training_bytes: int = 16 * 2**20,
) -> LanguageModel:
    """Train on a language-balanced sample of ``examples``, limited to ``max_training_bytes``.

    Rows with a null label or no letters in their text are ignored. Increase ``num_filters`` (per kernel width) and
    ``steps`` when training on many languages.
    """
    sample = balanced_sample(
        examples.select("doc_id", "text", col(label_col).alias("label")),
        max_training_bytes,
    )
    windows_by_lang = {}
    for language in sorted(set(sample.labels)):
        texts = (text for text, label in zip(*sample, strict=True) if label == language)
        windows = np.concatenate(
            [_split_into_windows(chunk)[0] for chunk in iter_chunks(texts)]
        )
        if (has_letters := _IS_LETTER[windows].any(axis=1)).any():
            windows_by_lang[language] = windows[has_letters]
    rng = np.random.default_rng(0)
    model = LanguageModel(
        list(windows_by_lang),
        [
            0.1 * rng.standard_normal((width, 256, num_filters), np.float32)
            for width in kernel_widths
        ],
        0.1
        * rng.standard_normal(
            (len(kernel_widths) * num_filters, len(windows_by_lang)), np.float32
        ),
        np.zeros(len(windows_by_lang), np.float32),
    )
    optimizer = Adam([*model.banks, model.output, model.bias])
    by_label = list(windows_by_lang.values())
    for step in range(steps if len(windows_by_lang) > 1 else 0):
        labels = rng.integers(len(windows_by_lang), size=_BATCH_WINDOWS)
        batch = np.stack(
            [by_label[label][rng.integers(len(by_label[label]))] for label in labels]
        )
        optimizer.step(model.gradients(batch, labels), 0.02 * (1 - step / steps))
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from ``model.predict`` to ``docs``, replacing any columns with those names.

    Returns one row per input row, including duplicates. Texts are processed in batches of windows, without truncation.
    """
    predicted = docs.withColumn("lang_pred", model.predict(col("text")))
    return predicted.withColumns(
        {name: predicted["lang_pred"][name] for name in ("lang_pred", "score")}
    )
