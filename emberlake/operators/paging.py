"""Parse raw responses from limit/offset pagination into ordered records.

A page is *readable* if its text is a JSON array of objects. A pull's *accepted* pages are the last
readable response for each offset, in offset order, up to and including the first page with fewer
records than its limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from emberlake.functions import json_text
from emberlake.functions.sql import evaluate_once
from emberlake.operators.groups import last_per_key, with_group_totals
from emberlake.operators.records import read_fields
from emberlake.operators.sequences import with_previous_values

PAGE_COLUMNS = ("page_id", "pull_id", "page_offset", "page_limit")


def split_pages(pages: DataFrame) -> DataFrame:
    """Explode responses into one row per record, with `pos`, `payload` and the page's `record_count`.

    A page without records produces one row with a null `pos`. If it is unreadable, its count is
    null and its `response_text` is retained.
    """
    payloads_expr = evaluate_once(json_text.parse_object_array("response_text"))
    parsed = pages.selectExpr("*", f"{payloads_expr} AS payloads").selectExpr(
        *PAGE_COLUMNS,
        "payloads",
        "array_size(payloads) AS record_count",
        "if(payloads IS NULL, response_text, NULL) AS response_text",
    )
    return parsed.selectExpr(
        "* EXCEPT (payloads)", "posexplode_outer(payloads) AS (pos, payload)"
    )


def unreadable_pages(exploded_pages: DataFrame) -> DataFrame:
    """Return the pages that could not be parsed, with their raw response text."""
    return exploded_pages.filter("record_count IS NULL").select(
        *PAGE_COLUMNS, "response_text"
    )


def page_records(exploded_pages: DataFrame) -> DataFrame:
    """Return the records from all readable pages."""
    return exploded_pages.filter("pos IS NOT NULL").select(
        *PAGE_COLUMNS, "pos", "payload"
    )


def _page_index(exploded_pages: DataFrame) -> DataFrame:
    return exploded_pages.filter("pos IS NULL OR pos = 0").select(
        *PAGE_COLUMNS, "record_count"
    )


def select_accepted_pages(exploded_pages: DataFrame) -> DataFrame:
    """Return the metadata of each pull's accepted pages, without payloads."""
    readable = _page_index(exploded_pages).filter("record_count IS NOT NULL")
    latest = last_per_key(readable, ["pull_id", "page_offset"], ["page_id"])
    aggregates = {
        "end_offset": (F.min, expr("if(record_count < page_limit, page_offset, NULL)"))
    }
    with_end_offset = with_group_totals(
        latest, ["pull_id"], aggregates, spread_by="page_offset"
    )
    return with_end_offset.filter(
        "end_offset IS NULL OR page_offset <= end_offset"
    ).drop("end_offset")


def select_accepted_records(
    exploded_pages: DataFrame, accepted: DataFrame | None = None
) -> DataFrame:
    """Return the records from accepted pages, including duplicate and invalid records."""
    accepted = select_accepted_pages(exploded_pages) if accepted is None else accepted
    return page_records(
        exploded_pages.join(accepted.select("page_id"), "page_id", "left_semi")
    )


def audit_pulls(exploded_pages: DataFrame) -> DataFrame:
    """Report request counts, missing pages, early termination and duplicate ids for each pull.

    `gaps` counts the accepted pages that don't start where the previous page ended.
    """
    accepted = select_accepted_pages(exploded_pages).selectExpr(
        "*", "bigint(page_offset) + page_limit AS page_end"
    )
    accepted = with_previous_values(
        accepted, ["pull_id"], ["page_offset"], "page_end", 1, "previous_end"
    )
    request_counts = (
        _page_index(exploded_pages)
        .groupBy("pull_id")
        .agg(
            expr("count(*) AS requests"),
            expr("count_if(record_count IS NULL) AS unreadable"),
        )
    )
    coverage = accepted.groupBy("pull_id").agg(
        expr("any(record_count < page_limit) AS reached_end"),
        expr("sum(record_count) AS record_count"),
        expr("count_if(page_offset != coalesce(previous_end[0], 0)) AS gaps"),
    )
    ids = read_fields(select_accepted_records(exploded_pages, accepted), ["id"]).filter(
        "id IS NOT NULL"
    )
    duplicate_counts = ids.groupBy("pull_id", "id").count().groupBy("pull_id")
    duplicate_counts = duplicate_counts.agg(expr("count_if(count > 1) AS repeated_ids"))
    return (
        request_counts.join(coverage, "pull_id", "left")
        .join(duplicate_counts, "pull_id", "left")
        .selectExpr(
            "pull_id",
            "requests",
            "unreadable",
            "coalesce(reached_end, false) AS reached_end",
            "coalesce(record_count, 0) AS record_count",
            "coalesce(repeated_ids, 0) AS repeated_ids",
            "coalesce(gaps, 0) AS gaps",
        )
    )
