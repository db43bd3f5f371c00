"""Data contracts and validation for the gold tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from mixlake.operators.frames import union_all
from mixlake.plans.dispatches.otif import order_otif
from mixlake.plans.dispatches.products import CUSTOMER_PUNCTUALITY
from mixlake.plans.dispatches.punctuality import customer_punctuality
from mixlake.plans.orders.daily import compute_daily_measures
from mixlake.plans.orders.monthly import demand_monthly, demand_quarterly
from mixlake.plans.orders.products import DEMAND_MONTHLY, DEMAND_QUARTERLY
from mixlake.plans.quality.contracts import (
    DataContract,
    check_contracts,
    raise_on_violations,
    with_table_row_counts,
)
from mixlake.session import run_concurrently
from mixlake.sources.lake import Lake, DataProduct


def _build_daily_not_null_contract(
    owner: str, product: DataProduct, *columns: str
) -> DataContract:
    return DataContract(
        owner, product.name, "updated_daily", columns, freshness_column=product.stamp
    )


# Freshness is based on the timestamp of the run that wrote the rows.
CONTRACTS = {
    DEMAND_MONTHLY.name: _build_daily_not_null_contract(
        "pedidos", DEMAND_MONTHLY, "cust_code"
    ),
    CUSTOMER_PUNCTUALITY.name: _build_daily_not_null_contract(
        "despachos", CUSTOMER_PUNCTUALITY, "cust_code", "tasa_otif_pct"
    ),
}


def enforce_field_rules(product: DataProduct, df: DataFrame, as_of: date) -> None:
    """Validate ``df`` before publishing, raising ``ContractError`` if it violates the product's field rules."""
    contract = replace(CONTRACTS[product.name], freshness=None)
    raise_on_violations(
        check_contracts(contract.frame(df.sparkSession), {product.name: df}, as_of)
    )


def check_gold_contracts(lake: Lake, as_of: date) -> DataFrame:
    """Check the published tables against ``CONTRACTS``."""
    tables = {
        product.name: lake.read_stamped(product)
        for product in (DEMAND_MONTHLY, CUSTOMER_PUNCTUALITY)
    }
    return check_contracts(
        union_all(contract.frame(lake.spark) for contract in CONTRACTS.values()),
        tables,
        as_of,
    )


def publish_gold(
    lake: Lake, orders: DataFrame, tickets: DataFrame, as_of: date
) -> None:
    """Publish the demand and punctuality tables directly from bronze rows, without writing silver tables."""

    def publish_demand() -> None:
        monthly_demand = lake.publish(
            DEMAND_MONTHLY, demand_monthly(compute_daily_measures(orders))
        )
        lake.publish(DEMAND_QUARTERLY, demand_quarterly(monthly_demand))

    punctuality = customer_punctuality(order_otif(tickets), as_of)
    run_concurrently(
        lake.spark,
        publish_demand,
        lambda: lake.publish(CUSTOMER_PUNCTUALITY, punctuality),
    )


def check_declared_contracts(
    lake: Lake, contracts: DataFrame, checked_on: date
) -> DataFrame:
    """Check the published demand and punctuality tables against a table of their owners' ``contracts``."""
    tables = {
        product.name: lake.read(product)
        for product in (DEMAND_MONTHLY, DEMAND_QUARTERLY, CUSTOMER_PUNCTUALITY)
    }
    return with_table_row_counts(check_contracts(contracts, tables, checked_on), tables)
