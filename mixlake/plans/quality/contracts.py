"""Validate tables against the data contracts declared by their owners.

A contract lists the columns that must be non-null, contain an email address, or contain a date that is not in the
future, and defines the table's freshness SLA.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mixlake.functions.fields import is_full_match
from mixlake.functions.literals import quote_identifier, literal, is_in
from mixlake.operators.frames import aggregate, with_columns, create_local_df, union_all
from mixlake.operators.joins import lookup_join

_EMAIL_PATTERN = r"[^@\s]++@[^@\s][^@\s.]*+\.[^@\s]++"

# The oldest date allowed by each freshness SLA.
_FRESHNESS_CUTOFFS = {
    "updated_daily": "date_sub({as_of}, 1)",
    "updated_monthly": "add_months({as_of}, -1)",
}
_DEFAULT_FRESHNESS_COLUMN = "file_date"
_FIELD_RULES = ("not_null", "email", "dob")
_CHECK_KEYS = ["table_name", "rule", "column_name"]


class ContractError(ValueError):
    """Raised when a table violates its data contract."""


@dataclass(frozen=True)
class DataContract:
    """An owner's data contract for a table. The fields match the columns that ``check_contracts`` reads."""

    data_product_name: str
    table_name: str
    freshness: str | None = None
    rules_field_not_null: Sequence[str] = ()
    rules_field_email: Sequence[str] = ()
    rules_field_dob: Sequence[str] = ()
    freshness_column: str = _DEFAULT_FRESHNESS_COLUMN

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the contract as a single-row DataFrame."""
        rule_columns_ddl = ", ".join(
            f"rules_field_{rule} array<string>" for rule in _FIELD_RULES
        )
        schema = f"data_product_name string, table_name string, freshness string, {rule_columns_ddl}, freshness_column string"
        return create_local_df(spark, [astuple(self)], schema)


def check_contracts(
    contracts: DataFrame, tables: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Return one row per product, table, rule and column, with a ``violations`` count and a ``passed`` flag.

    Each table is scanned once, regardless of how many contracts reference it. A rule that cannot be evaluated, because
    its table or column is missing or has the wrong type, fails with null violations without blocking other rules.
    Freshness is checked on the contract's ``freshness_column``, or on ``file_date`` if ``contracts`` lacks that field.
    """
    spark = contracts.sparkSession
    rules = _explode_rules(contracts)
    violation_exprs = {
        (name, *check): sql
        for name, table in tables.items()
        for check, sql in _build_violation_exprs(table, as_of).items()
    }
    schema = "table_name string, rule string, column_name string"
    # Safe to collect: at most a few rows per table column, regardless of the number of contracts.
    requested_checks = (
        create_local_df(spark, violation_exprs, schema)
        .join(rules, _CHECK_KEYS, "left_semi")
        .collect()
    )

    results = [create_local_df(spark, [], f"{schema}, violations bigint")]
    for name, table in tables.items():
        count_exprs = [
            f"struct({', '.join(map(literal, check))}, {violation_exprs[check]})"
            for check in requested_checks
            if check[0] == name
        ]
        if count_exprs:
            results.append(
                table.selectExpr(f"inline(array({', '.join(count_exprs)}))").toDF(
                    *_CHECK_KEYS, "violations"
                )
            )
    return with_columns(
        lookup_join(rules, union_all(results), _CHECK_KEYS), passed="violations <=> 0"
    )


def with_table_row_counts(
    check_results: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``table_rows`` to the result of ``check_contracts``, so violations can be compared with table size."""
    row_counts = (
        aggregate(table, [], table_name=literal(name), table_rows="count(*)")
        for name, table in tables.items()
    )
    joined = check_results.join(union_all(row_counts), "table_name", "left")
    return joined.select(
        "data_product_name", *_CHECK_KEYS, "table_rows", "violations", "passed"
    )


def raise_on_violations(check_results: DataFrame) -> None:
    """Raise ``ContractError`` if any rule in the result of ``check_contracts`` failed."""
    if failed_checks := check_results.filter("NOT passed").collect():
        messages = (
            f"{rule} on {table}.{column} ({count or 'untestable'})"
            for _, table, rule, column, count, _ in failed_checks
        )
        raise ContractError(f"Broken rules: {', '.join(messages)}")


def _explode_rules(contracts: DataFrame) -> DataFrame:
    rule_structs = [
        f"struct({literal(rule)} AS rule, array_compact(rules_field_{rule}) AS columns)"
        for rule in _FIELD_RULES
    ]
    freshness_column_expr = (
        "freshness_column"
        if "freshness_column" in contracts.columns
        else literal(_DEFAULT_FRESHNESS_COLUMN)
    )
    rule_structs.append(
        f"struct(freshness AS rule, if({is_in('freshness', _FRESHNESS_CUTOFFS)}, array({freshness_column_expr}), NULL) AS columns)"
    )
    rules = contracts.selectExpr(
        "data_product_name", "table_name", f"inline(array({', '.join(rule_structs)}))"
    )
    return (
        with_columns(rules, column_name="explode(columns)").drop("columns").distinct()
    )


def _build_violation_exprs(table: DataFrame, as_of: date) -> dict[tuple[str, str], str]:
    """Map each (rule, column) pair applicable to ``table`` to the SQL aggregate that counts its violations."""
    violation_exprs = {}
    for name, sql_type in table.dtypes:
        column = quote_identifier(name)
        violation_exprs["not_null", name] = f"count_if({column} IS NULL)"
        violation_exprs["email", name] = (
            f"count_if(NOT {is_full_match(f'string({column})', _EMAIL_PATTERN)})"
        )
        if sql_type in ("date", "timestamp", "timestamp_ntz"):
            violation_exprs["dob", name] = (
                f"count_if(date({column}) > {literal(as_of)})"
            )
            for rule, cutoff_template in _FRESHNESS_CUTOFFS.items():
                violation_exprs[rule, name] = (
                    f"if(max(date({column})) >= {cutoff_template.format(as_of=literal(as_of))}, 0L, 1L)"
                )
    return violation_exprs
