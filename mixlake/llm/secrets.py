"""Detect credentials in text using known patterns and the sliding-window Shannon entropy of candidate strings.

All detection uses row-level column expressions, so a scan needs no shuffle and no Python UDF.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from mixlake.llm.spans import let, find_matches, redact_spans

WINDOW_CHARS = 20


class CharacterClass(NamedTuple):
    """Entropy rule: a string over ``alphabet`` is a secret of this ``kind`` if any window reaches ``min_bits``."""

    kind: str
    alphabet: str
    min_bits: float


# Smallest alphabet first. Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 2.95),
    CharacterClass("entropy_base36", string.ascii_uppercase + string.digits, 3.45),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.75
    ),
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, *(char_class.kind for char_class in CHARACTER_CLASSES))

# Patterns for harmless high-entropy strings. A match anywhere in a candidate is enough to exclude it.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[+/_-])++[0-9]{0,4}$",  # words, identifiers and paths
    r"^[A-Z_-]++$",  # constants
    r"^[0-9/_-]++$",  # numbers and dates
    r"^(?:(?:[A-Za-z][a-z]*+|[0-9]{1,8}+)?+[/_-]){2,}+[a-z]*+[0-9]{0,8}$",  # slugs
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity hashes
    r"(?i)example|sample|placeholder|changeme|dummy|x{6}|abcdefgh|01234567|12345678",
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_CANDIDATE_PATTERN = rf"(?<![a-zA-Z0-9+/_-])[a-zA-Z0-9+/_-]{{{WINDOW_CHARS},}}+"


def max_window_entropy(value: Column, alphabet: Column) -> Column:
    """Return the maximum window entropy of ``value`` in bits per character. ``value`` must fill at least one window.

    The window state holds a count per character of ``alphabet`` and the sum of ``count * log2(count)``. Each step
    changes two counts and updates the sum incrementally instead of recounting the window.
    """
    terms = lit(
        [
            count * math.log2(count) if count else 0.0
            for count in range(WINDOW_CHARS + 2)
        ]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def find_min_total(symbols: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            counts, incoming = state["counts"], symbols[i]
            outgoing = coalesce(get(symbols, i - WINDOW_CHARS), lit(-1))
            increase = terms[counts[incoming] + 1] - terms[counts[incoming]]
            decrease = when(
                outgoing >= 0, terms[counts[outgoing]] - terms[counts[outgoing] - 1]
            ).otherwise(0.0)
            total = state["total"] + when(
                incoming != outgoing, increase - decrease
            ).otherwise(0.0)
            new_counts = transform(
                counts,
                lambda n, k: n
                + (k == incoming).cast("int")
                - (k == outgoing).cast("int"),
            )
            return make_state(
                new_counts,
                total,
                least(state["least"], when(i >= WINDOW_CHARS - 1, total)),
            )

        initial_state = make_state(
            array_repeat(lit(0), length(alphabet)), lit(0.0), lit(math.inf)
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, advance_window
        )["least"]

    char_indices = transform(
        regexp_extract_all(value, lit("."), 0), lambda char: instr(alphabet, char) - 1
    )
    return math.log2(WINDOW_CHARS) - let(char_indices, find_min_total) / WINDOW_CHARS


def _make_span(match: Column, kind: Column, entropy: Column) -> Column:
    bounds = (match[field].alias(field) for field in ("start", "end"))
    return struct(*bounds, kind.alias("kind"), entropy.alias("entropy"))


def _find_pattern_spans(text: Column) -> list[Column]:
    assignments = find_matches(
        text, _ASSIGNMENT_PATTERN, text.contains("=") | text.contains(":")
    )
    matches_by_kind = (
        F.filter(
            assignments,
            lambda match: length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
            >= 6,
        ),
        find_matches(text, "AKIA[A-Z0-9]{16,}+", text.contains("AKIA")),
        find_matches(text, "[0-9a-f]{24,}+"),
    )

    def to_spans(kind: str, matches: Column) -> Column:
        return transform(
            matches,
            lambda match: _make_span(match, lit(kind), lit(None).cast("double")),
        )

    return list(map(to_spans, PATTERN_KINDS, matches_by_kind))


def _find_high_entropy_spans(text: Column, allow_list: Sequence[str]) -> Column:
    rules = array(
        *(
            struct(*(lit(v).alias(k) for k, v in rule._asdict().items()))
            for rule in CHARACTER_CLASSES
        )
    )

    def evaluate_candidate(match: Column) -> Column:
        def apply_rule(rule: Column) -> Column:
            entropy = max_window_entropy(match["value"], rule["alphabet"])
            return let(
                entropy,
                lambda bits: when(
                    bits >= rule["min_bits"], _make_span(match, rule["kind"], bits)
                ),
            )

        return let(
            F.filter(rules, lambda rule: btrim(match["value"], rule["alphabet"]) == "")[
                0
            ],
            apply_rule,
        )

    candidates = find_matches(text, _CANDIDATE_PATTERN)
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )
    return F.filter(
        transform(candidates, evaluate_candidate), lambda span: span.isNotNull()
    )


def find_secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return the secret spans in ``text`` (``start``, ``end``, ``kind``, ``entropy``), sorted by position.

    ``entropy`` is null for pattern matches. A string may be reported under several kinds. ``allow_list`` suppresses
    only entropy-based detections.
    """
    return sort_array(
        concat(*_find_pattern_spans(text), _find_high_entropy_spans(text, allow_list))
    )


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add or replace the ``spans`` column of ``docs`` with the result of ``find_secret_spans``.

    All rows are preserved, including duplicates. Texts are never truncated; null or empty texts have no spans.
    """
    return docs.withColumn("spans", find_secret_spans(col("text"), allow_list))


def redact_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each secret with a placeholder. Null texts, texts without secrets and other columns are unchanged."""
    return docs.withColumn(
        "text", redact_spans(col("text"), find_secret_spans(col("text"), allow_list))
    )
