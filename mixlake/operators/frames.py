"""Helpers for ``select``, ``withColumns`` and ``groupBy().agg()`` that take SQL expressions as keyword arguments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mixlake.functions.literals import quote_identifier


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each expression as ``<sql> AS <name>``."""
    return [f"{sql} AS {quote_identifier(name)}" for name, sql in expressions.items()]


def project(df: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the aliased expressions."""
    return df.selectExpr(*kept, *alias_expressions(expressions))


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. References to a replaced column resolve to its original value."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(df: DataFrame, keys: Iterable[str], /, **measures: str) -> DataFrame:
    """Compute ``measures`` grouped by ``keys`` (columns or aliased expressions). Null keys are grouped together."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, alias_expressions(measures)))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return df.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def distinct_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select and deduplicate ``columns`` as one struct, which is faster to hash and compare for wide rows."""
    return (
        df.selectExpr(f"struct({', '.join(columns)}) AS row").distinct().select("row.*")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    union_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. It has a known size and needs no Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
