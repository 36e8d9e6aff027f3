"""Merge-on-read incident table: a date-sorted base, one delta per load, and a view over both.

A load never modifies existing files. It writes new row versions, plus tombstones for the versions
that they supersede. The table's view filters out superseded rows until compaction merges
everything into a new base.

Spark can skip Parquet pages on date columns but not on `timestamp_ntz`. A row whose `incident_date`
is exactly midnight, as nearly all are, therefore also stores it as the date `plain_day`, and the
view derives `incident_date` from that. Catalyst can then push a reader's filter down to the date
column. The few non-midnight rows are clustered together and scanned for every date range.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from emberlake.functions.dates import timestamp_literal
from emberlake.functions.sql import quoted
from emberlake.operators.checks import CheckFailed, require_primary_key
from emberlake.operators.groups import (
    BROADCAST_BYTES,
    last_per_key,
    estimate_size_bytes,
)
from emberlake.operators.merge import filter_by_keys
from emberlake.schema import COLUMN_TYPES, INCIDENT_SCHEMA, KEY, TEXT, to_ddl
from emberlake.session import run_concurrently, create_small_df
from emberlake.storage.layout import (
    get_bloom_filter_options,
    clustered,
    get_page_size_options,
)
from emberlake.storage.published import (
    VersionMetadata,
    PublishedTable,
    build_parquet_relation,
)

# Stored alongside the incident columns: `layer` is the version that wrote a delta row (null in the
# base), and `arrival` identifies the source feed record, for merge rules that need it.
_INTERNAL_COLUMN_TYPES = {
    "plain_day": "date",
    "layer": "int",
    "arrival": "struct<logical_date: date, page_no: int, record_id: bigint>",
}
# Number of stored rows that each `rows_of` row represents. Only an adopted base can have
# duplicate ids.
COPIES = "_copies"
_SAME_VERSION_WINDOW = f"PARTITION BY {KEY} ORDER BY layer RANGE CURRENT ROW"
_DAY_EXPR = "CAST(incident_date AS date)"
_MIDNIGHT_DATE_EXPR = (
    f"if(incident_date = CAST({_DAY_EXPR} AS timestamp_ntz), {_DAY_EXPR}, NULL)"
)
_SUPERSEDES_CONDITION = (
    f"gone.{KEY} = stored.{KEY} AND gone.layer > coalesce(stored.layer, 0)"
)


@dataclass(frozen=True)
class ValidatedStagedVersion:
    """The table's next version, written and validated but not yet published."""

    content: Mapping[str, Any]
    row_count: int


class IncidentTable(PublishedTable):
    """A published table with the 66 incident columns and any added later. Initially empty."""

    def __init__(self, spark: SparkSession, name: str):
        super().__init__(spark, name)
        self.create_if_absent(INCIDENT_SCHEMA)
        # Maps each accepted feed key beyond the standard 66 to its text column.
        self.added_keys: dict[str, str] = dict(self._record.get("added_keys", {}))
        self._rows_in_version: dict[int, int] = {}

    @property
    def column_types(self) -> dict[str, str]:
        """The public column names and types of the next version."""
        return COLUMN_TYPES | dict.fromkeys(self.added_keys.values(), TEXT)

    @property
    def loaded_batches(self) -> list[date]:
        """The dates of the feed batches merged since the last bulk load, in ascending order."""
        return sorted(map(date.fromisoformat, self.notes.get("loaded", [])))

    @property
    def covered_through(self) -> date:
        """The latest batch date covered by the last bulk load, or `date.min` if there is none."""
        return date.fromisoformat(
            self.notes.get("loaded_through", date.min.isoformat())
        )

    @property
    def loaded_through(self) -> date:
        """The latest batch date reflected in the published rows, or `date.min` if there is none."""
        return max([self.covered_through, *self.loaded_batches])

    @property
    def pending_loads(self) -> int:
        """The number of deltas not yet compacted into the base."""
        return len(self._record.get("changes", []))

    def row_count(self) -> int:
        """Return the row count recorded at publish time, or else compute and cache it."""
        if "row_count" in self._record:
            return self._record["row_count"]
        if self.version not in self._rows_in_version:
            self._rows_in_version[self.version] = self.read().count()
        return self._rows_in_version[self.version]

    def require_row_count(self) -> None:
        """Count all published rows and raise `CheckFailed` if the total is not `row_count`."""
        if (actual_count := self.read().count()) != self.row_count():
            raise CheckFailed(
                f"{self.name} has {actual_count} rows, expected {self.row_count()}"
            )

    def read(self) -> DataFrame:
        """Read the snapshot at `version`, regardless of catalog changes by other sessions."""
        return (
            self.spark.sql(self._view(self._record)) if self.folder else super().read()
        )

    def read_days(self, first: date, before: date) -> DataFrame:
        """Read rows whose `incident_date` is in the half-open range [`first`, `before`)."""
        date_col = col("incident_date")
        return self.read().filter(
            (date_col >= timestamp_literal(first))
            & (date_col < timestamp_literal(before))
        )

    def read_stored(self) -> DataFrame:
        """Read the current rows, including internal columns."""
        stored_df = self._all_versions()
        deltas = self._record.get("changes")
        if not deltas:
            return stored_df
        tombstones_df = self.spark.read.parquet(
            *(f"{delta['folder']}/superseded" for delta in deltas)
        )
        tombstones_df = (
            broadcast(tombstones_df)
            if _can_broadcast_changes(deltas)
            else tombstones_df
        )
        return stored_df.alias("stored").join(
            tombstones_df.alias("gone"), expr(_SUPERSEDES_CONDITION), "left_anti"
        )

    def pending_ids(self) -> DataFrame:
        """Return the ids whose current row is in an uncompacted delta."""
        return self._all_versions().filter("layer IS NOT NULL").select(KEY).distinct()

    def rows_of(self, ids: DataFrame, without: Collection[str] = ()) -> DataFrame:
        """Return the `read_stored` rows for the materialized `ids`, with a `COPIES` column.

        Only matching rows are shuffled. The incident columns in `without` are pruned from the scan.
        """
        versions_df = filter_by_keys(
            self._all_versions().drop(*without), ids.select(KEY)
        )
        if not self.pending_loads:
            return versions_df.withColumn(COPIES, expr("1L"))
        counted_df = versions_df.withColumn(
            COPIES, expr(f"count(*) OVER ({_SAME_VERSION_WINDOW})")
        )
        return last_per_key(counted_df, [KEY], ["layer"])

    def write_checked(
        self,
        rows: DataFrame,
        sort_by: str = "incident_date",
        expected: int | None = None,
    ) -> ValidatedStagedVersion:
        """Stage a new base. Raises `CheckFailed` on a primary key violation or row count mismatch.

        The input is counted first, unless the caller provides the `expected` count.
        """
        expected = rows.count() if expected is None else expected
        staged = self.write_base(rows, expected, sort_by)
        if staged.row_count != expected:
            raise CheckFailed(f"stored {staged.row_count} of {expected} rows")
        return staged

    def write_base(
        self, rows: DataFrame, size: int, sort_by: str = "incident_date"
    ) -> ValidatedStagedVersion:
        """Stage about `size` rows as a new base, leaving row count reconciliation to the caller.

        Raises `CheckFailed` on a primary key violation.
        """
        staging_dir = self._new_folder()
        column_count = len(self.column_types)
        written_count = require_primary_key(
            self._write_rows(rows, staging_dir, size, None, sort_by), [KEY]
        )
        return ValidatedStagedVersion(
            {**self._declaration(), "folder": staging_dir, "width": column_count},
            written_count,
        )

    def write_changes(
        self, upserts_df: DataFrame, superseded_df: DataFrame, size: int
    ) -> ValidatedStagedVersion:
        """Stage about `size` upserted rows as a delta, validating only the delta's primary key.

        `superseded_df` is the materialized result of `rows_of` for the same ids. The returned row
        count covers the whole table, so the caller can reconcile it with its inserts: the current
        count, plus the rows read back from the new files, minus the tombstoned rows.
        """
        if not self.folder:
            return self.write_checked(upserts_df)
        staging_dir = self._new_folder()
        layer = self.version + 1

        def write_upserts() -> int:
            written_df = self._write_rows(
                upserts_df, f"{staging_dir}/rows", size, layer
            )
            return require_primary_key(written_df, [KEY])

        def write_tombstones() -> tuple[int, int]:
            tombstones_df = superseded_df.select(
                KEY, "plain_day", lit(layer).alias("layer"), COPIES
            )
            writer = clustered(tombstones_df, "plain_day").write.options(
                **get_page_size_options(size)
            )
            writer.parquet(f"{staging_dir}/superseded")
            written_df = self.spark.read.schema(tombstones_df.schema).parquet(
                f"{staging_dir}/superseded"
            )
            return written_df.agg(F.sum(COPIES)).first()[0] or 0, estimate_size_bytes(
                written_df.drop(COPIES)
            )

        upsert_count, (superseded_count, tombstone_bytes), current_count = (
            run_concurrently(
                self.spark, write_upserts, write_tombstones, self.row_count
            )
        )
        delta = {
            "folder": staging_dir,
            "width": len(self.column_types),
            "listed_bytes": tombstone_bytes,
        }
        deltas = [*self._record.get("changes", []), delta]
        content = {**self._record, **self._declaration(), "changes": deltas}
        return ValidatedStagedVersion(
            content, current_count + upsert_count - superseded_count
        )

    def publish_checked(
        self, staged: ValidatedStagedVersion, notes: VersionMetadata | None = None
    ) -> None:
        """Publish the staged version, keeping the current `notes` unless new ones are given."""
        self._commit({**staged.content, "row_count": staged.row_count}, notes)

    def _declaration(self) -> dict[str, Any]:
        return {"schema": to_ddl(self.column_types), "added_keys": self.added_keys}

    def _all_versions(self) -> DataFrame:
        """Read all stored rows, even superseded ones. Columns missing from older files are null."""
        schema = to_ddl(self.column_types | _INTERNAL_COLUMN_TYPES)
        if not self.folder:
            return create_small_df(self.spark, [], schema)
        delta_paths = (
            f"{delta['folder']}/rows" for delta in self._record.get("changes", [])
        )
        return self.spark.read.schema(schema).parquet(self.folder, *delta_paths)

    def _write_rows(
        self,
        rows: DataFrame,
        path: str,
        size: int,
        layer: int | None,
        sort_by: str = "incident_date",
    ) -> DataFrame:
        """Write rows in the file layout shared by all bases and deltas, and read them back."""
        types = self.column_types | _INTERNAL_COLUMN_TYPES
        exprs = {
            name: quoted(name) if name in rows.columns else "NULL" for name in types
        }
        exprs |= {"plain_day": _MIDNIGHT_DATE_EXPR, "layer": layer or "NULL"}
        output_df = rows.selectExpr(
            *(f"CAST({exprs[n]} AS {types[n]}) AS {quoted(n)}" for n in types)
        )
        sort_columns = (
            ("plain_day", sort_by) if sort_by == "incident_date" else (sort_by,)
        )
        options = get_bloom_filter_options("incident_number") | get_page_size_options(
            size
        )
        clustered(output_df, *sort_columns).write.options(**options).parquet(path)
        return self.spark.read.schema(output_df.schema).parquet(path)

    def _view(self, manifest: Mapping[str, Any]) -> str:
        return (
            _build_layered_view_sql(manifest)
            if "added_keys" in manifest
            else super()._view(manifest)
        )


def _can_broadcast_changes(changes: list[dict]) -> bool:
    return sum(delta["listed_bytes"] for delta in changes) <= BROADCAST_BYTES


def _build_layered_view_sql(manifest: Mapping[str, Any]) -> str:
    """Build the SQL for the current rows, as a union of midnight and non-midnight rows.

    A layer's `width` is the table's column count when that layer was written. Each directory is
    referenced only once, because Spark lists it and reads a Parquet footer for every reference.
    """
    columns = [*COLUMN_TYPES, *manifest["added_keys"].values()]
    deltas = manifest.get("changes", [])
    base = build_parquet_relation([manifest["folder"]])
    if "width" not in manifest:
        # A base that was adopted in place has no internal columns.
        base = f"(SELECT *, date(NULL) AS plain_day, int(NULL) AS layer FROM {base})"
    layers = [(base, manifest.get("width", len(COLUMN_TYPES)))]
    for width, group in groupby(deltas, lambda delta: delta["width"]):
        layers.append(
            (
                build_parquet_relation([delta["folder"] for delta in group], "/rows"),
                width,
            )
        )

    def build_projection(width: int) -> str:
        null_columns = (f"string(NULL) AS {quoted(name)}" for name in columns[width:])
        return ", ".join(
            [*map(quoted, columns[:width]), *null_columns, "plain_day", "layer"]
        )

    union_sql = " UNION ALL ".join(
        f"SELECT {build_projection(width)} FROM {relation}"
        for relation, width in layers
    )
    ctes = f"stored AS ({union_sql})"
    if deltas:
        tombstone_relation = build_parquet_relation(
            [delta["folder"] for delta in deltas], "/superseded"
        )
        ctes += f", gone AS (SELECT * FROM {tombstone_relation})"

    def build_current_rows_sql(
        null_check: str, date_expr: str, day_condition: str
    ) -> str:
        projection = ", ".join(
            date_expr if n == "incident_date" else quoted(n) for n in columns
        )
        hint = (
            "/*+ BROADCAST(gone) */ "
            if deltas and _can_broadcast_changes(deltas)
            else ""
        )
        anti_join = (
            f" LEFT ANTI JOIN gone ON {_SUPERSEDES_CONDITION} AND {day_condition}"
            if deltas
            else ""
        )
        return f"SELECT {hint}{projection} FROM stored{anti_join} WHERE plain_day IS {null_check}"

    # Joining on the day lets date range filters be pushed down to the tombstone files too.
    derived_date_expr = "CAST(plain_day AS timestamp_ntz) AS incident_date"
    midnight_sql = build_current_rows_sql(
        "NOT NULL", derived_date_expr, "gone.plain_day = stored.plain_day"
    )
    non_midnight_sql = build_current_rows_sql(
        "NULL", "incident_date", "gone.plain_day IS NULL"
    )
    return f"WITH {ctes} {midnight_sql} UNION ALL {non_midnight_sql}"
