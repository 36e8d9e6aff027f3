"""Extract changes from a paginated source and deliver them to the daily load."""

import time
import uuid
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberlake.functions import json_text
from emberlake.functions.dates import LOOKBACK_DAYS, get_lookback_cutoff
from emberlake.functions.sql import evaluate_once, literal
from emberlake.operators import paging
from emberlake.operators.checks import CheckFailed
from emberlake.operators.metrics import PAGE_SIZE
from emberlake.operators.records import read_fields
from emberlake.plans.history import recorded_step
from emberlake.schema import KEY
from emberlake.session import create_small_df, tuned
from emberlake.sources.feed import get_batch_path, list_batch_dates, write_feed
from emberlake.sources.paged import PagedSource, Selection
from emberlake.sources.pages import list_landed_requests, read_pages, write_pages
from emberlake.storage import files
from emberlake.storage.logs import LogTable
from emberlake.storage.scratch import ScratchSpace

_FIRST_WAVE_PAGES = 8
_PULL_SCHEMA = (
    "attempt string, logical_date date, folder string, status string, requests bigint, "
    "fetched_pages bigint, total_records bigint, distinct_ids bigint, missed_records bigint, "
    "seconds double"
)


@dataclass(frozen=True)
class PullResult:
    """The outcome of an extract and the location of its pages.

    `status` is `complete`, `shifted` if record offsets changed between requests, or `unfinished`.
    `requests` counts the pages up to the first partial page, and `fetched_pages` those fetched by
    this run. `missed_records` is the shortfall against the total reported by the source.
    """

    folder: str
    status: str
    requests: int
    fetched_pages: int
    total_records: int
    distinct_ids: int
    missed_records: int
    seconds: float


@tuned
def extract_pages(
    spark: SparkSession,
    source: PagedSource,
    pages_folder: str,
    logical_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    page_size: int = PAGE_SIZE,
    table: str | None = None,
    stop_at_page: int | None = None,
) -> PullResult:
    """Extract all changes since the cutoff, one JSON array per page, up to the first partial page.

    Pages are fetched in parallel, in rounds that double in size. A total reported by the source
    only sizes the first round, so the source may grow during the extract. Corrupt pages are not
    written and raise `CheckFailed`. After such a failure, an interruption, or reaching
    `stop_at_page`, the next call fetches only the missing pages.

    If the target `table` is given, the outcome is logged to `<table>_pulls` and the runtime to
    the run history.
    """
    if page_size < 1:
        raise ValueError("the page size must be at least 1")
    start_time = time.monotonic()
    cutoff = get_lookback_cutoff(logical_date, lookback_days)
    folder = f"{pages_folder}/{logical_date}_since_{cutoff.date()}_by_{page_size}"
    files.make_folder(spark, folder)
    step = recorded_step(spark, table, "extract") if table else nullcontext({})
    with step as result, ScratchSpace(spark) as scratch:
        selection = source.select(cutoff, scratch)
        fetcher = _PageFetcher(
            spark, selection, folder, int(f"{logical_date:%Y%m%d}"), page_size
        )
        expected_total = _get_initial_total(spark, f"{folder}.total", selection.total)
        page_count, reached_end = fetcher.run(stop_at_page)
        id_counts_df = (
            read_fields(read_pull_records(spark, folder, page_count), [KEY])
            .groupBy(KEY)
            .count()
        )
        record_count, distinct_count, duplicate_count = id_counts_df.selectExpr(
            "coalesce(sum(count), 0)",
            "count(id)",
            "coalesce(sum(nvl2(id, count - 1, 0)), 0)",
        ).first()
        result["row_count"] = record_count

    missing_count = max(expected_total - (record_count - duplicate_count), 0)
    status = (
        "unfinished"
        if not reached_end
        else "shifted" if duplicate_count or missing_count else "complete"
    )
    seconds = time.monotonic() - start_time
    pull = PullResult(
        folder,
        status,
        page_count,
        fetcher.fetched,
        record_count,
        distinct_count,
        missing_count,
        seconds,
    )
    if table:
        entry = {
            "attempt": uuid.uuid4().hex,
            "logical_date": logical_date,
            **asdict(pull),
        }
        pulls_table = LogTable(spark, f"{table}_pulls", ["attempt"])
        pulls_table.append(
            create_small_df(spark, [entry], _PULL_SCHEMA), within="false"
        )
    return pull


def read_pull_records(spark: SparkSession, folder: str, page_count: int) -> DataFrame:
    """Read the first `page_count` pages as records with `page_id` (0-based), `pos` and `payload`."""
    pages_df = read_pages(spark, folder).filter(f"page_id < {page_count:d}")
    return paging.page_records(paging.split_pages(pages_df))


@tuned
def deliver_batch(
    spark: SparkSession, pull: PullResult, feed_folder: str, logical_date: date
) -> bool:
    """Write a pull to the feed as the batch for `logical_date`; return False if it already exists.

    The batch appears in the feed folder atomically. The load tolerates duplicate ids, but a pull
    with fewer distinct ids than the reported total is rejected: extract it again into a new folder.
    """
    if logical_date in list_batch_dates(spark, feed_folder):
        return False
    if pull.status == "unfinished" or pull.missed_records:
        raise CheckFailed(
            f"{pull.folder} is {pull.status} and lacks {pull.missed_records} records"
        )
    with ScratchSpace(spark) as scratch:
        extracted_df = scratch.save(
            read_pull_records(spark, pull.folder, pull.requests)
        )
        record_count = extracted_df.count()
        if record_count != pull.total_records:
            raise CheckFailed(
                f"{pull.folder} holds {record_count} of {pull.total_records} records"
            )
        batch_df = extracted_df.selectExpr(
            "page_offset + pos AS record_id",
            f"{literal(logical_date)} AS logical_date",
            "int(page_id) AS page_no",
            "localtimestamp() AS fetched_at",
            "payload",
        )
        staging_folder = files.ManagedFolder(spark, feed_folder, "_incoming")
        try:
            files.make_folder(spark, get_batch_path(staging_folder.path, logical_date))
            write_feed(batch_df, staging_folder.path)
            target_path = get_batch_path(feed_folder, logical_date)
            files.rename(
                spark, get_batch_path(staging_folder.path, logical_date), target_path
            )
        finally:
            staging_folder.remove()
    return True


def _get_initial_total(spark: SparkSession, path: str, total: int | None) -> int:
    """Return the reported total, capped at the value saved on the first attempt; 0 if unknown."""
    if total is None:
        return 0
    if not files.exists(spark, path):
        files.create_text_file(spark, path, str(total))
    return min(total, int(files.read_text(spark, path)))


@dataclass
class _PageFetcher:
    """Fetches and writes the pages of one pull, tracking how many were fetched."""

    spark: SparkSession
    selection: Selection
    folder: str
    pull_id: int
    page_size: int
    fetched: int = 0

    def run(self, stop_at_page: int | None) -> tuple[int, bool]:
        """Fetch missing pages; return the pull's page count and whether the last page is partial."""
        total = self.selection.total
        pages_per_round = _FIRST_WAVE_PAGES
        page_count = pages_per_round if total is None else total // self.page_size + 1
        while True:
            page_count = (
                page_count if stop_at_page is None else min(page_count, stop_at_page)
            )
            self._land(page_count)
            partial_page_id = self._first_short_page()
            page_count = page_count if partial_page_id is None else partial_page_id + 1
            if missing_count := self._missing(page_count).count():
                raise CheckFailed(
                    f"{missing_count} pages came short or damaged; run the extract again"
                )
            if partial_page_id is not None or page_count == stop_at_page:
                return page_count, partial_page_id is not None
            pages_per_round *= 2
            page_count += pages_per_round

    def _missing(self, page_count: int) -> DataFrame:
        offsets_df = self.spark.range(
            0, page_count * self.page_size, self.page_size
        ).toDF("page_offset")
        return offsets_df.join(
            list_landed_requests(self.spark, self.folder), "page_offset", "left_anti"
        )

    def _land(self, page_count: int) -> None:
        page_size = self.page_size
        count_expr = json_text.array_length("response_text")
        # A page with fewer records than the reported total implies is truncated, not the last page.
        is_complete = f"{count_expr} >= least({page_size:d}, {self.selection.total or 0:d} - page_offset)"
        responses_df = self.selection.fetch(
            self._missing(page_count), page_size
        ).filter(is_complete)
        request_exprs = f"{self.pull_id:d}L AS pull_id", f"{page_size:d} AS page_limit"
        pages_df = responses_df.selectExpr(
            "*", *request_exprs, f"page_offset DIV {page_size:d} AS page_id"
        )
        self.fetched += write_pages(pages_df, self.folder)

    def _first_short_page(self) -> int | None:
        count_expr = (
            f"{evaluate_once(json_text.array_length('response_text'))} AS served"
        )
        sizes_df = read_pages(self.spark, self.folder).selectExpr("page_id", count_expr)
        return sizes_df.selectExpr(
            f"min(if(served < {self.page_size:d}, page_id, NULL))"
        ).first()[0]
