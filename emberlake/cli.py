"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from emberlake.functions.dates import LOOKBACK_DAYS
from emberlake.operators.calendar import FIRST_DAY, LAST_DAY
from emberlake.operators.checks import CheckFailed
from emberlake.operators.metrics import PAGE_SIZE
from emberlake.plans import daily_load, extract
from emberlake.plans.backfill import backfill
from emberlake.plans.bulk_load import bulk_load
from emberlake.plans.calendar import report_coverage, store_calendar
from emberlake.plans.compaction import compact
from emberlake.plans.marts import read_marts, refresh_marts
from emberlake.plans.replay import replay_quarantine
from emberlake.plans.warehouse import Warehouse, build_warehouse, open_warehouse
from emberlake.queries.registry import all_queries
from emberlake.session import build_session
from emberlake.sources.paged import UrlSource
from emberlake.sources.pages import read_pages
from emberlake.storage.incidents import IncidentTable
from emberlake.storage.published import VersionedTable
from emberlake.streaming.upsert import start_upsert

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and print its result as JSON. Return 1 if a data quality check fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("emberlake").setLevel(logging.INFO)
    try:
        result = options.command(build_session(options.master), options)
    except CheckFailed as exc:
        print(f"check failed: {exc}", file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result))
    return 0


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return open_warehouse(spark, options.namespace, options.location)


def _run_build(spark: SparkSession, options: Options) -> Any:
    """Build the warehouse from an export and subsequent feed batches, or resume that build."""
    namespace = _open_warehouse(spark, options).namespace
    return {
        "ran": build_warehouse(
            spark, options.csv, options.feed, namespace, options.exported
        )
    }


def _run_bulk_load(spark: SparkSession, options: Options) -> Any:
    """Overwrite the incident table with a CSV export."""
    table = _open_warehouse(spark, options).incidents
    return asdict(bulk_load(spark, options.csv, table, options.exported))


def _calendar(spark: SparkSession, options: Options) -> Any:
    """Rebuild the calendar table and report incidents outside its date range."""
    warehouse = _open_warehouse(spark, options)
    store_calendar(spark, warehouse.calendar, options.start, options.end)
    incidents_df = IncidentTable(spark, warehouse.incidents).read()
    return report_coverage(spark, warehouse.calendar, incidents_df).first().asDict()


def _run_extract(spark: SparkSession, options: Options) -> Any:
    """Fetch one day's changes from a paginated API and land them as a feed batch."""
    source = UrlSource(options.count_url, options.page_url)
    extract_args = (
        options.pages,
        options.date,
        options.lookback_days,
        options.page_size,
    )
    result = extract.extract_pages(
        spark, source, *extract_args, _open_warehouse(spark, options).incidents
    )
    delivered = extract.deliver_batch(spark, result, options.feed, options.date)
    return {**asdict(result), "delivered": delivered}


def _run_load(spark: SparkSession, options: Options) -> Any:
    """Merge all pending feed batches, or only the batch for a given date."""
    table = _open_warehouse(spark, options).incidents
    lookback_days = options.lookback_days
    if options.date:
        return daily_load.load_day(
            spark, options.feed, table, options.date, lookback_days
        )
    return daily_load.load_pending(
        spark, options.feed, table, lookback_days=lookback_days
    )


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Upsert feed batches as they arrive."""
    table = _open_warehouse(spark, options).incidents
    start_upsert(
        spark, options.feed, table, options.progress, options.every
    ).awaitTermination()


def _run_backfill(spark: SparkSession, options: Options) -> Any:
    """Backfill missed changes from landed pages without overwriting newer rows."""
    repairs_df = backfill(
        spark,
        read_pages(spark, options.pages),
        _open_warehouse(spark, options).incidents,
    )
    return dict(repairs_df.groupBy("action").count().collect())


def _run_compact(spark: SparkSession, options: Options) -> Any:
    """Merge the changes loaded since the last compaction into the incident table's base."""
    return asdict(compact(spark, _open_warehouse(spark, options).incidents))


def _run_replay(spark: SparkSession, options: Options) -> Any:
    """Accept new feed keys as columns and replay the records quarantined because of them."""
    table = _open_warehouse(spark, options).incidents
    column_mapping = dict(pair.rsplit("=", 1) for pair in options.accept)
    replay_args = (
        options.feed,
        f"{table}_feed_quarantine",
        column_mapping,
        options.lookback_days,
    )
    return {"released": replay_quarantine(spark, table, *replay_args)}


def _run_refresh(spark: SparkSession, options: Options) -> Any:
    """Validate the incident table's key and rebuild the three data marts."""
    warehouse = _open_warehouse(spark, options)
    refresh_marts(spark, warehouse.incidents, warehouse.calendar, warehouse.namespace)
    return dict(
        read_marts(spark, warehouse.namespace).groupBy("mart").count().collect()
    )


def _list_superseded(spark: SparkSession, options: Options) -> Any:
    """List the directories of superseded table versions for a retention job to expire."""
    table = f"{_open_warehouse(spark, options).namespace}.{options.table}"
    return VersionedTable(spark, table).superseded_folders()


def _run_sql(spark: SparkSession, options: Options) -> None:
    """Show the result of a SQL query over the warehouse's tables."""
    _open_warehouse(spark, options)
    spark.sql(options.statement).show(options.rows, truncate=60)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a registered query on a data directory and show or write its result."""
    result_df = all_queries()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "emberlake", description="An incident warehouse on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--namespace", default="emberlake", help="the warehouse's namespace"
    )
    parser.add_argument(
        "--location", help="its folder, if not in Spark's warehouse folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    add_command("build", _run_build, "csv", "feed").add_argument(
        "--exported", required=True, **date_kwargs
    )
    bulk_parser = add_command("bulk-load", _run_bulk_load, "csv")
    bulk_parser.add_argument(
        "--exported", help="feed batches before this day count as loaded", **date_kwargs
    )
    calendar_parser = add_command("calendar", _calendar)
    calendar_parser.add_argument("--start", default=FIRST_DAY, **date_kwargs)
    calendar_parser.add_argument("--end", default=LAST_DAY, **date_kwargs)

    extract_parser = add_command("extract", _run_extract, "pages", "feed")
    extract_parser.add_argument("--date", required=True, **date_kwargs)
    extract_parser.add_argument(
        "--count-url", help="if the API tells a total; may hold {cutoff}"
    )
    extract_parser.add_argument(
        "--page-url", required=True, help="may hold {cutoff}, {limit} and {offset}"
    )
    extract_parser.add_argument("--page-size", type=int, default=PAGE_SIZE)
    load_parser = add_command("load", _run_load, "feed")
    load_parser.add_argument("--date", **date_kwargs)
    replay_parser = add_command("replay", _run_replay, "feed")
    replay_parser.add_argument("accept", nargs="+", metavar="KEY=COLUMN")
    for lookback_parser in (extract_parser, load_parser, replay_parser):
        lookback_parser.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)

    add_command("stream", _run_stream, "feed", "progress").add_argument(
        "--every",
        help='keep running and look for batches this often, such as "10 minutes"',
    )
    add_command("backfill", _run_backfill, "pages")
    add_command("compact", _run_compact)
    add_command("refresh", _run_refresh)
    add_command("superseded", _list_superseded).add_argument("table")

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", metavar="PATH", help="a new folder for the whole result"
    )
    for display_parser in (sql_parser, query_parser):
        display_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser
