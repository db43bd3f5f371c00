"""Order jobs that run against a dataset directory. Jobs that write a table use a scratch lake."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from mixlake.functions.literals import literal
from mixlake.plans.orders import cohorts, current, daily, monthly, products, refresh
from mixlake.plans.orders.products import DAY_KEYS, MONTH_KEYS
from mixlake.sources.dataset import REPORT_DATE, read_orders
from mixlake.sources.lake import Lake
from mixlake.sources.refresh import VersionedSource

LAST_WEEK = REPORT_DATE - timedelta(days=7)


def _load_daily_measures(
    spark: SparkSession, data_dir: str, columns: Iterable[str], variety: bool = False
) -> DataFrame:
    return daily.compute_daily_measures(
        read_orders(spark, data_dir), variety=variety
    ).selectExpr(*DAY_KEYS, *columns)


def _load_monthly_measures(
    spark: SparkSession, data_dir: str, variety: bool = False
) -> DataFrame:
    return monthly.monthly_measures(
        daily.compute_daily_measures(read_orders(spark, data_dir), variety=variety)
    )


def order_geo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order's job site with its zone, quadrant, distance ring and density class."""
    return daily.with_site_geography(
        read_orders(spark, data_dir).select(
            "order_code", "obra_latitud", "obra_longitud"
        )
    )


def orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full table of orders per customer, day and location."""
    lake = Lake.scratch(spark)
    refresh.refresh_orders_daily(lake, VersionedSource(read_orders(spark, data_dir)))
    return lake.read(products.ORDERS_DAILY)


def daily_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and order, site and mix counts per customer, day and location."""
    return _load_daily_measures(
        spark, data_dir, products.DAY_VOLUME_COLUMNS, variety=True
    )


def daily_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order fulfilment metrics per customer, day and location."""
    return _load_daily_measures(spark, data_dir, products.DAY_FULFILMENT_COLUMNS)


def daily_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average trip leg durations and truck intervals per customer, day and location."""
    return _load_daily_measures(spark, data_dir, products.DAY_CYCLE_COLUMNS)


def daily_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mixes, load sizes, building elements and projects per customer, day and location."""
    return _load_daily_measures(
        spark, data_dir, products.DAY_LIST_COLUMNS, variety=True
    )


def daily_site_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid, bounding box and dispersion of job sites per customer, day and location."""
    return _load_daily_measures(spark, data_dir, products.DAY_FOOTPRINT_COLUMNS)


def daily_location_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer-day by job site area type and geographic concentration."""
    return daily.build_location_profile(read_orders(spark, data_dir))


def daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority alert per customer, day and location."""
    return _load_daily_measures(spark, data_dir, products.DAY_ALERT_COLUMNS)


def daily_zone_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's month-to-date totals, daily rank and daily share within each zone."""
    return daily.compute_zone_metrics(read_orders(spark, data_dir))


def demand_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full monthly demand table and return it sorted by month (latest first), then volume rank."""
    monthly_df = monthly.demand_monthly(
        daily.compute_daily_measures(read_orders(spark, data_dir))
    )
    published_df = Lake.scratch(spark).publish(products.DEMAND_MONTHLY, monthly_df)
    return published_df.orderBy(
        "ano_pedido",
        "mes_numero",
        "ranking_volumen_general_mes",
        ascending=[False, False, True],
    )


def monthly_demand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly order and volume totals, with activity and delivery rates."""
    return _load_monthly_measures(spark, data_dir).selectExpr(
        *MONTH_KEYS, *products.MONTH_TOTAL_COLUMNS
    )


def monthly_operating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each customer's daily counts, fulfilment and cycle times by month."""
    return _load_monthly_measures(spark, data_dir, variety=True).selectExpr(
        *MONTH_KEYS, *products.MONTH_OPERATING_COLUMNS
    )


def monthly_geo_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the most frequent job site locations and geographic coverage per customer and month."""
    return _load_monthly_measures(spark, data_dir).selectExpr(
        *MONTH_KEYS, *products.MONTH_GEO_COLUMNS
    )


def monthly_customer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade monthly customer health from deliveries and alerts, and report the most frequent daily categories."""
    return _load_monthly_measures(spark, data_dir, variety=True).selectExpr(
        *MONTH_KEYS, *products.MONTH_HEALTH_COLUMNS
    )


def monthly_demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's growth rates, moving averages and year-to-date totals."""
    trends_df = monthly.with_trends(
        _load_monthly_measures(spark, data_dir).selectExpr(*monthly.TREND_INPUTS)
    )
    return trends_df.selectExpr(*MONTH_KEYS, *products.MONTH_TREND_COLUMNS)


def monthly_market_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the customers within each month and zone, and give their shares and strategic segment."""
    ranked_df = monthly.with_market_ranks(
        _load_monthly_measures(spark, data_dir).selectExpr(*monthly.MARKET_INPUTS)
    )
    return ranked_df.selectExpr(*MONTH_KEYS, *products.MONTH_MARKET_COLUMNS)


def demand_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the quarterly demand table and return it sorted by quarter, then ordered volume, both descending."""
    extra_columns = (
        "ano_pedido",
        "trimestre_numero",
        "periodo_trimestre",
        "volumen_entregado_mes",
        "salud_cliente",
    )
    monthly_df = monthly.with_market_ranks(
        _load_monthly_measures(spark, data_dir).selectExpr(
            *monthly.MARKET_INPUTS, *extra_columns
        )
    )
    published_df = Lake.scratch(spark).publish(
        products.DEMAND_QUARTERLY, monthly.demand_quarterly(monthly_df)
    )
    return published_df.orderBy(
        "ano_pedido", "trimestre_numero", "volumen_pedido_trimestre", ascending=False
    )


def demand_calendar_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's demand trends by calendar month."""
    return monthly.compute_calendar_trends(read_orders(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-order cohort."""
    return cohorts.compute_cohort_retention(read_orders(spark, data_dir))


def orders_current_upsert(
    spark: SparkSession, data_dir: str, recent_from: date = LAST_WEEK
) -> DataFrame:
    """Backfill the current orders table from files dated before ``recent_from``, then upsert the rest."""
    orders_df = read_orders(spark, data_dir)
    table_name = Lake.scratch(spark).qualify("comercial", "silver", "orders_current")
    current.upsert_orders(
        orders_df.filter(f"file_date < {literal(recent_from)}"), table_name
    )
    current.upsert_orders(
        orders_df.filter(f"file_date >= {literal(recent_from)}"), table_name
    )
    return current.current_orders(spark, table_name)
