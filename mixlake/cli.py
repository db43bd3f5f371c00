"""The command line. A scheduler needs nothing more than these commands, all of which are safe to repeat."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mixlake.plans.customers import history
from mixlake.plans.customers import queries as customer_queries
from mixlake.plans.dispatches import queries as dispatch_queries
from mixlake.plans.geography import queries as geography_queries
from mixlake.plans.ingest import dated, diagnostics, extracts, reconciliation, snapshots
from mixlake.plans.ingest import queries as ingest_queries
from mixlake.plans.models import queries as model_queries
from mixlake.plans.orders import queries as order_queries
from mixlake.plans.orders.products import DEMAND_RESTATEMENTS
from mixlake.plans.quality import queries as quality_queries
from mixlake.plans.quality.contracts import raise_on_violations
from mixlake.plans.runs import domains, gold, totals
from mixlake.plans.stock import queries as stock_queries
from mixlake.plans.stock import sales
from mixlake.session import build_session
from mixlake.sources import compaction
from mixlake.sources.dataset import stream_table
from mixlake.sources.feeds import (
    CUSTOMERS,
    DATED_FEEDS,
    ORDERS,
    SALE_LINES,
    SNAPSHOT_FEEDS,
    TICKETS,
    Feed,
)
from mixlake.sources.lake import Lake
from mixlake.sources.landing import LandingArea
from mixlake.streaming import deliveries
from mixlake.streaming import queries as stream_queries
from mixlake.streaming.ingest import start_ingest_stream

FEEDS = {feed.name: feed for feed in (*DATED_FEEDS, *SNAPSHOT_FEEDS)}

QUERIES = {
    name: query
    for module in (
        ingest_queries,
        order_queries,
        dispatch_queries,
        customer_queries,
        stock_queries,
        quality_queries,
        geography_queries,
        model_queries,
        stream_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_TICKET_STREAMING_JOBS = {
    "order-otif": deliveries.follow_order_otif,
    "plant-hours": deliveries.follow_plant_hours,
    "site-sessions": deliveries.follow_site_sessions,
    "distinct-tickets": deliveries.follow_distinct_tickets,
}

_OPTIONS = {
    "--lake": {
        "required": True,
        "help": "folder that holds the bronze, silver and gold tables",
    },
    "--landing": {
        "required": True,
        "help": "folder with one subfolder of CSV files per feed",
    },
    "--data": {
        "required": True,
        "help": "folder with one <table>.parquet per source table",
    },
    "--to": {
        "required": True,
        "help": "folder for the priced sale lines and their summary, as CSV",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "report date as YYYY-MM-DD (default: today)",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: stop when drained)"
    },
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _create_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, args.prefix)


def _resolve_as_of_date(args: argparse.Namespace) -> date:
    return args.as_of or date.today()


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a dataset's orders and tickets as dated CSV."""
    extracts.land_extracts(
        LandingArea(spark, args.landing), args.data, _resolve_as_of_date(args)
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run one domain, all three, or the stocked goods, from the landing area to gold."""
    lake = _create_lake(spark, args)
    if args.domain == "orders":
        domains.run_orders(lake, args.landing)
        return totals.summarize_order_tables(lake)
    if args.domain == "dispatches":
        domains.run_dispatches(lake, args.landing, _resolve_as_of_date(args))
        return totals.summarize_dispatch_tables(lake)
    if args.domain == "customers":
        return domains.run_customers(lake, args.landing, _resolve_as_of_date(args))
    if args.domain == "stock":
        return domains.run_stock(lake, args.landing, _resolve_as_of_date(args))
    domains.run_all(lake, args.landing, _resolve_as_of_date(args))
    return totals.summarize_customer_profile(lake)


def rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop the silver order and delivery tables and make them anew from bronze, as after a change of rules."""
    lake = _create_lake(spark, args)
    domains.rebuild_silver(lake)
    return totals.summarize_silver_tables(lake)


def restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the order domain, and store which customer months that adds to the published demand or changes in it."""
    lake = _create_lake(spark, args)
    domains.run_orders(lake, args.landing, restatements=True)
    return lake.read(DEMAND_RESTATEMENTS)


def recount(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank all months of the landed stock counts anew, and price a file of sale lines."""
    lake = _create_lake(spark, args)
    domains.run_stock_recount(lake, args.landing, args.sale_lines, args.to)
    return totals.summarize_stock_tables(lake, args.to)


def check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the gold tables against their contracts, and fail if one is broken."""
    checked = gold.check_gold_contracts(
        _create_lake(spark, args), _resolve_as_of_date(args)
    )
    raise_on_violations(checked)
    return checked


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a feed's new dated files to bronze."""
    feed = FEEDS[args.feed]
    table_name = _create_lake(spark, args).bronze(feed)
    return dated.load_dated_files(
        spark, feed, table_name, args.landing, full_refresh=args.full_refresh
    ).totals


def reload(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace loaded dates with their corrected files."""
    feed = FEEDS[args.feed]
    return dated.reload_corrected_files(
        spark,
        feed,
        _create_lake(spark, args).bronze(feed),
        args.landing,
        dates=args.dates,
    ).report


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a snapshot feed's bronze table with the landed extract."""
    feed = FEEDS[args.feed]
    table_name = _create_lake(spark, args).bronze(feed)
    snapshots.load_snapshot(
        spark,
        feed,
        table_name,
        args.landing,
        _resolve_as_of_date(args),
        infer_schema=args.infer_schema,
    )


def examine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Hold a feed's landed files against bronze, without loading any."""
    feed = FEEDS[args.feed]
    landing = LandingArea(spark, args.landing)
    bronze = dated.read_bronze_table(
        spark, feed, _create_lake(spark, args).bronze(feed)
    )
    if args.check == "preview":
        return dated.preview_load(landing, feed, bronze).report
    return reconciliation.reconcile_load(landing, feed, bronze)


def diagnose(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the landed values that do not fit their column, or infer the types that all do fit."""
    records = diagnostics.read_landed_records(
        LandingArea(spark, args.landing), [FEEDS[args.feed]]
    )
    if args.check == "misfits":
        return diagnostics.find_invalid_values(records).drop("line_id")
    return diagnostics.infer_types(records)


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite a bronze table's small files as large ones."""
    feed = FEEDS[args.feed]
    table = dated.open_bronze_table(spark, feed, _create_lake(spark, args).bronze(feed))
    return reconciliation.summarize_compaction(table, compaction.compact(table))


def track_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the bronze customer snapshot into the customer history."""
    lake = _create_lake(spark, args)
    history.merge_snapshot(lake, lake.read_bronze(CUSTOMERS), _resolve_as_of_date(args))


def price_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Price the landed sale lines, total them per product, and deliver both as CSV."""
    lines = snapshots.read_snapshot(LandingArea(spark, args.landing), SALE_LINES)
    return sales.export_sales(lines.select(*SALE_LINES.columns), args.to)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a feed's dated files as a stream."""
    feed = FEEDS[args.feed]
    start_ingest_stream(
        spark, feed, _create_lake(spark, args).bronze(feed), args.landing, args.every
    ).awaitTermination()


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table current as files are added to a dataset's orders and tickets."""
    lake = _create_lake(spark, args)
    tickets = stream_table(spark, args.data, TICKETS.bronze_name)
    if args.table in _TICKET_STREAMING_JOBS:
        stream = _TICKET_STREAMING_JOBS[args.table](lake, tickets, args.every)
    else:
        orders = stream_table(spark, args.data, ORDERS.bronze_name)
        stream = deliveries.follow_order_progress(lake, orders, tickets, args.every)
    stream.awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one query over a dataset."""
    chosen = QUERIES[args.name]
    if args.as_of is None:
        return chosen(spark, args.data)
    if "as_of" not in inspect.signature(chosen).parameters:
        raise SystemExit(f"{args.name} does not depend on a report date")
    return chosen(spark, args.data, as_of=args.as_of)


def build_parser() -> argparse.ArgumentParser:
    """The commands with their arguments."""
    parser = argparse.ArgumentParser(prog="mixlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, where spark-submit does not set it"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the name of every database"
    )
    parser.add_argument(
        "--out",
        help="write the whole result to this new Parquet folder instead of showing its start",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *options: str, feeds: Sequence[Feed] = ()
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(command=command)
        if feeds:
            added.add_argument("feed", choices=[feed.name for feed in feeds])
        for option in options:
            added.add_argument(option, **_OPTIONS[option])
        return added

    add(deliver, "--data", "--landing", "--as-of")
    add(run, "--lake", "--landing", "--as-of").add_argument(
        "domain", choices=["orders", "dispatches", "customers", "all", "stock"]
    )
    add(rebuild, "--lake")
    add(restate, "--lake", "--landing")
    add(recount, "--lake", "--landing", "--to").add_argument(
        "--sale-lines", required=True, help="headed CSV to price"
    )
    add(check, "--lake", "--as-of")
    add(load, "--lake", "--landing", feeds=DATED_FEEDS).add_argument(
        "--full-refresh", action="store_true", help="drop the table first"
    )
    add(reload, "--lake", "--landing", feeds=DATED_FEEDS).add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="only these file dates"
    )
    add(snapshot, "--lake", "--landing", "--as-of", feeds=SNAPSHOT_FEEDS).add_argument(
        "--infer-schema",
        action="store_true",
        help="take the columns and types from the files",
    )
    add(examine, "--lake", "--landing", feeds=DATED_FEEDS).add_argument(
        "check", choices=["preview", "reconcile"]
    )
    add(diagnose, "--landing", feeds=list(FEEDS.values())).add_argument(
        "check", choices=["misfits", "types"]
    )
    add(compact, "--lake", feeds=DATED_FEEDS)
    add(track_customers, "--lake", "--as-of")
    add(price_sales, "--landing", "--to")
    add(watch, "--lake", "--landing", "--every", feeds=DATED_FEEDS)
    add(follow, "--lake", "--data", "--every").add_argument(
        "table", choices=[*_TICKET_STREAMING_JOBS, "order-progress"]
    )

    queries = add(query, "--data")
    queries.add_argument("name", choices=QUERIES, metavar="name")
    queries.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="report date (default: the query's own)",
    )
    queries.formatter_class = argparse.RawDescriptionHelpFormatter
    queries.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, or on the command line."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mixlake").setLevel(logging.INFO)
    result = args.command(build_session(args.master), args)
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(100, truncate=60)
