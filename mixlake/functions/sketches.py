"""Sketches for approximate distinct counts that can be stored and merged."""

from __future__ import annotations


def hash_or_null(column: str) -> str:
    """Hash a value of any type to 64 bits, preserving nulls."""
    return f"if({column} IS NULL, NULL, xxhash64({column}))"


def hll_sketch(column: str, lg_config_k: int = 14) -> str:
    """Aggregate: build a HyperLogLog sketch of the non-null values (8 kB and 0.8 percent error by default).

    Values are hashed first because ``hll_sketch_agg`` supports only a few types and ignores empty strings.
    """
    return f"hll_sketch_agg({hash_or_null(column)}, {lg_config_k})"
