"""Versioned tables with atomic updates, following the write-audit-publish pattern.

Each version is staged in a new directory that is invisible to readers. Publishing writes a small
numbered manifest alongside the data and points the table's view at the staged files, which is a
single catalog update even if the schema changes. Writing the manifest is the commit point. It also
holds job metadata (`notes`), such as the batches loaded, so data and progress stay consistent, and
any session can restore the view from it. Published files are immutable, so a running query
finishes on the version it started with.

A table supports one writer at a time. A commit fails if its version number already exists.
"""

import json
import logging
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from emberlake.functions.sql import null_safe_in, quoted
from emberlake.operators.checks import require_primary_key
from emberlake.storage import catalog, files

_log = logging.getLogger(__name__)

VersionMetadata = Mapping[str, Any]
Period = date | None

_STAGED_NAME_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]+")
_VIEW_COMMENT = "The latest version published by Emberlake"
# Directories staged by this process, which are the only ones that it may delete.
_own_drafts: dict[str, files.ManagedFolder] = {}
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StagedVersion:
    """A written but unpublished version, with its rows read back from the staging directory."""

    folder: str
    rows: DataFrame


class VersionedTable:
    """A table at its latest published version. Opening it syncs the table's catalog entry."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.home = catalog.get_table_location(spark, name)
        filenames = files.list_names(spark, f"{self.home}/_published")
        stems = (filename.removesuffix(".json") for filename in filenames)
        self.version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        self._record: dict[str, Any] = {}
        if self.version:
            self._record = json.loads(
                files.read_text(spark, self._record_path(self.version))
            )
            self._expose()

    @property
    def notes(self) -> dict[str, Any]:
        """The job metadata committed with the current version."""
        return self._record.get("notes", {})

    @property
    def folder(self) -> str | None:
        """The current version's data directory, or None if no data has been published."""
        return self._record.get("folder")

    def superseded_folders(self) -> list[str]:
        """List the directories of old and abandoned versions, for a retention job to expire."""
        active_dirs = {self.folder, *self._record.get("periods", {}).values()}
        active_dirs.update(delta["folder"] for delta in self._record.get("changes", []))
        matches = map(
            _STAGED_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.home)
        )
        candidates = (
            match[0] for match in matches if match and int(match[1]) <= self.version
        )
        return sorted({f"{self.home}/{name}" for name in candidates} - active_dirs)

    def reclaim(self) -> list[str]:
        """Delete the superseded directories written by this process, and return their paths."""
        owned_dirs = [path for path in self.superseded_folders() if path in _own_drafts]
        for path in owned_dirs:
            _own_drafts.pop(path).remove()
        return owned_dirs

    def read(self) -> DataFrame:
        """Read the table as currently registered in the catalog."""
        return self.spark.table(self.name)

    def publish_notes(self, notes: VersionMetadata) -> None:
        """Record progress with a metadata-only commit."""
        self._commit(self._record, notes)

    def _new_folder(self) -> str:
        staging_dir = files.ManagedFolder(
            self.spark, self.home, f"v{self.version + 1:08d}"
        )
        path = f"{self.home}/{staging_dir.path.rpartition('/')[2]}"
        _own_drafts[path] = staging_dir
        return path

    def _require_own_name(self) -> None:
        metadata = catalog.describe_table(self.spark, self.name)
        if metadata and metadata.get("comment") != _VIEW_COMMENT:
            table_type = metadata["type"].lower()
            raise ValueError(
                f"{self.name} is taken ({table_type}); publish under a new name"
            )

    def _write(
        self, rows: DataFrame, options: Mapping[str, str], *partition_by: str
    ) -> StagedVersion:
        staging_dir = self._new_folder()
        rows.write.options(**options).parquet(
            staging_dir, partitionBy=partition_by or None
        )
        return StagedVersion(
            staging_dir, self.spark.read.schema(rows.schema).parquet(staging_dir)
        )

    def _commit(
        self, content: Mapping[str, Any], notes: VersionMetadata | None
    ) -> None:
        if not self.version:
            self._require_own_name()
        manifest = {**content, "notes": self.notes if notes is None else dict(notes)}
        if "folder" in manifest:
            manifest["view"] = self._view(manifest)
        files.create_text_file(
            self.spark, self._record_path(self.version + 1), json.dumps(manifest)
        )
        self.version += 1
        self._record = manifest
        self._expose()
        _log.info("published version %d of %s", self.version, self.name)

    def _record_path(self, version: int) -> str:
        return f"{self.home}/_published/{version:08d}.json"

    def _view(self, manifest: Mapping[str, Any]) -> str:
        """Build the view SQL for a version's manifest."""
        if "periods" in manifest:
            return _build_period_view_sql(manifest)
        return f"SELECT * FROM {build_parquet_relation([manifest['folder']])}"

    def _expose(self) -> None:
        if self.folder:
            query = self._record.get("view") or self._view(self._record)
            catalog.create_view(self.spark, self.name, query, _VIEW_COMMENT)


class PublishedTable(VersionedTable):
    """A versioned table whose schema and data are fully replaced on publish."""

    def read(self) -> DataFrame:
        """Read the snapshot at `version`, regardless of catalog changes by other sessions."""
        if not self.folder:
            return super().read()
        return self.spark.read.schema(self._record["schema"]).parquet(self.folder)

    def create_if_absent(self, schema: str) -> Self:
        """Create an empty view with the given schema if the table does not exist yet."""
        if not self.folder and not self.spark.catalog.tableExists(self.name):
            catalog.create_view(
                self.spark, self.name, _build_empty_query(schema), _VIEW_COMMENT
            )
        return self

    def adopt(self, path: str, schema: str) -> Self:
        """Publish existing Parquet files in place, without copying them."""
        data_dir = files.qualify_path(self.spark, path)
        self.publish(
            StagedVersion(data_dir, self.spark.read.schema(schema).parquet(data_dir))
        )
        return self

    def write_draft(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> StagedVersion:
        """Stage the table's next version with the given Parquet write options."""
        return self._write(rows, options or {})

    def publish(
        self, staged: StagedVersion, notes: VersionMetadata | None = None
    ) -> None:
        """Publish the staged version, keeping the current `notes` unless new ones are given."""
        self._commit(
            {"folder": staged.folder, "schema": catalog.get_schema_ddl(staged.rows)},
            notes,
        )

    def replace(
        self,
        rows: DataFrame,
        key: str | None = None,
        notes: VersionMetadata | None = None,
    ) -> DataFrame:
        """Stage the rows, validate `key` as the primary key if given, publish, and read back."""
        staged = self.write_draft(rows)
        if key:
            require_primary_key(staged.rows, [key])
        self.publish(staged, notes)
        return self.read()


class PeriodPartitionedTable(VersionedTable):
    """A table partitioned by period, with atomic overwrite of any set of partitions.

    The `period` column holds the period's start date, or null. The view reads each partition from
    the version that last wrote it, so an overwrite leaves the other partitions' files untouched.
    """

    def read_periods(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the current rows of the given periods (default: all) directly from their files."""
        reader = self.spark.read.schema(self._record["schema"])
        filters = _get_folder_filters(self._record, periods)
        return reduce(
            DataFrame.unionByName,
            (reader.parquet(path).filter(predicate) for path, predicate in filters),
        )

    def write_draft(self, rows: DataFrame) -> StagedVersion:
        """Stage the complete replacement data for the periods in `rows`."""
        return self._write(rows, {}, "period")

    def publish(
        self,
        staged: StagedVersion,
        replaces: Collection[Period] | None = None,
        notes: VersionMetadata | None = None,
    ) -> None:
        """Overwrite the given periods (default: all). Any without staged rows become empty."""
        periods = {
            partition_value: path
            for partition_value, path in self._record.get("periods", {}).items()
            if replaces is not None and _parse_period(partition_value) not in replaces
        }
        for entry in files.list_names(self.spark, staged.folder):
            if entry.startswith("period="):
                periods[entry.removeprefix("period=")] = staged.folder
        schema = catalog.get_schema_ddl(staged.rows)
        self._commit(
            {"folder": staged.folder, "periods": periods, "schema": schema}, notes
        )


def build_parquet_relation(paths: Sequence[str], suffix: str = "") -> str:
    """Build a SQL relation over Parquet files in sibling directories, or a subdirectory of each."""
    parent = paths[0].rpartition("/")[0]
    names = [path.rpartition("/")[2] for path in paths]
    pattern = paths[0] if len(paths) == 1 else f"{parent}/{{{','.join(names)}}}"
    return f"parquet.{quoted(pattern + suffix)}"


def _build_empty_query(schema: str) -> str:
    return f"SELECT inline(CAST(array() AS array<struct<{schema}>>))"


def _parse_period(name: str) -> Period:
    return None if name == _NULL_PARTITION else date.fromisoformat(name)


def _get_folder_filters(
    manifest: Mapping[str, Any], requested_periods: Collection[Period] | None
) -> list[tuple[str, str]]:
    """Return each directory to read, with a predicate that selects its current periods."""
    periods_by_path: dict[str, list[Period]] = {}
    for partition_value, path in manifest["periods"].items():
        if (
            requested_periods is None
            or _parse_period(partition_value) in requested_periods
        ):
            periods_by_path.setdefault(path, []).append(_parse_period(partition_value))
    periods_by_path = periods_by_path or {manifest["folder"]: []}
    return [
        (path, null_safe_in("CAST(period AS date)", periods))
        for path, periods in periods_by_path.items()
    ]


def _build_period_view_sql(manifest: Mapping[str, Any]) -> str:
    if not manifest["periods"]:
        return _build_empty_query(manifest["schema"])
    return " UNION ALL ".join(
        "SELECT * EXCEPT (period), CAST(period AS date) AS period "
        f"FROM parquet.{quoted(path)} WHERE {predicate}"
        for path, predicate in _get_folder_filters(manifest, None)
    )
