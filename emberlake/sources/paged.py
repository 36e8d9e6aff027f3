"""Sources that serve changed records using limit/offset pagination.

A source returns the records matching a cutoff in a stable order and may report a total count.
Executors fetch pages in parallel. If the source changes during extraction, a record can be missed
at a page boundary; the next load's lookback window picks it up.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, to_json

from emberlake.functions.cells import format_as_string
from emberlake.functions.dates import timestamp_literal
from emberlake.functions.sql import quoted
from emberlake.operators.sequences import with_row_number
from emberlake.schema import KEY, TIME
from emberlake.storage.scratch import ScratchSpace


@dataclass(frozen=True)
class Selection:
    """A paginated result set of the records matching a cutoff.

    `fetch` takes a DataFrame of `page_offset` values and the page size, and returns each offset
    with its `response_text`. `total` is None if the source doesn't report a count.
    """

    total: int | None
    fetch: Callable[[DataFrame, int], DataFrame]


class PagedSource(Protocol):
    """A source that supports paginated extraction."""

    def select(self, cutoff: datetime, scratch: ScratchSpace) -> Selection:
        """Select the records changed at or after `cutoff`."""


@dataclass(frozen=True)
class TableSource:
    """Paginates a Spark-readable table, such as a replica of the publisher's, ordered by ID."""

    rows: DataFrame

    def select(self, cutoff: datetime, scratch: ScratchSpace) -> Selection:
        matching = self.rows.filter(col("data_as_of") >= timestamp_literal(cutoff))
        ranked = with_row_number(matching, [KEY], "_rank", scratch)
        fields = ", ".join(
            (
                quoted(name)
                if dtype == TIME
                else f"{format_as_string(quoted(name), dtype)} AS {quoted(name)}"
            )
            for name, dtype in self.rows.dtypes
        )
        json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        records = ranked.select(
            "_rank", to_json(expr(f"struct({fields})"), json_options)
        )
        records = records.toDF("rank", "record")

        def fetch(offsets: DataFrame, page_size: int) -> DataFrame:
            offset_expr = f"(rank - 1) DIV {page_size:d} * {page_size:d} AS page_offset"
            requested_records = records.selectExpr("*", offset_expr).join(
                offsets, "page_offset", "left_semi"
            )
            # Each group is one page, so its size is bounded by the page size.
            sorted_records = "sort_array(collect_list(struct(rank, record))).record"
            response_expr = expr(
                f"concat('[', array_join({sorted_records}, ','), ']') AS response_text"
            )
            # Union placeholder rows so every offset gets a page, even past the end. With a join, Spark
            # would estimate the pages' size from their compressed source and broadcast all their text.
            padded_records = requested_records.unionByName(
                offsets, allowMissingColumns=True
            )
            return padded_records.groupBy("page_offset").agg(response_expr)

        return Selection(ranked.count(), fetch)


@dataclass(frozen=True)
class GrowingTableSource:
    """Simulates a publisher's table that grows during pagination. Reports no total count.

    Rows with `data_loaded_at` at or after `grows_at` become visible only after the first page.
    """

    rows: DataFrame
    grows_at: datetime

    def select(self, cutoff: datetime, scratch: ScratchSpace) -> Selection:
        is_late = coalesce(
            col("data_loaded_at") >= timestamp_literal(self.grows_at), lit(False)
        )
        initial_selection = TableSource(self.rows.filter(~is_late)).select(
            cutoff, scratch
        )
        full_selection = TableSource(self.rows).select(cutoff, scratch)

        def fetch(offsets: DataFrame, page_size: int) -> DataFrame:
            first_page = initial_selection.fetch(
                offsets.filter("page_offset = 0"), page_size
            )
            return first_page.union(
                full_selection.fetch(offsets.filter("page_offset > 0"), page_size)
            )

        return Selection(None, fetch)


@dataclass(frozen=True)
class UrlSource:
    """Fetches pages from a web API, with at most `connections` concurrent requests.

    The optional `count_url` may contain `{cutoff}`; it must return a JSON number, which may be
    quoted and nested, as in `[{"count": "12"}]`. `page_url` may also contain `{limit}` and
    `{offset}`, and must request a stable sort order. Each connection requests offsets in ascending
    order. A failed request fails its task, which Spark retries.
    """

    count_url: str | None
    page_url: str
    connections: int = 8
    timeout_seconds: float = 60

    def select(self, cutoff: datetime, scratch: ScratchSpace) -> Selection:
        encoded_cutoff = quote(cutoff.isoformat(timespec="microseconds"))
        page_url = self.page_url
        timeout = self.timeout_seconds

        def fetch(offsets: DataFrame, page_size: int) -> DataFrame:
            # Nested so it is pickled by value and executors don't need to import this package.
            def download_pages(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for offset in batch["page_offset"].to_pylist():
                        url = page_url.format(
                            cutoff=encoded_cutoff, limit=page_size, offset=offset
                        )
                        with urlopen(url, timeout=timeout) as response:
                            text = response.read().decode()
                        yield pa.record_batch(
                            {"page_offset": [offset], "response_text": [text]}
                        )

            partitioned_offsets = offsets.repartition(
                self.connections
            ).sortWithinPartitions("page_offset")
            return partitioned_offsets.mapInArrow(
                download_pages, "page_offset bigint, response_text string"
            )

        return Selection(self._total(encoded_cutoff) if self.count_url else None, fetch)

    def _total(self, encoded_cutoff: str) -> int:
        with urlopen(
            self.count_url.format(cutoff=encoded_cutoff), timeout=self.timeout_seconds
        ) as response:
            total = json.load(response)
        while isinstance(total, (list, dict)):
            (total,) = total.values() if isinstance(total, dict) else total
        return int(total)
