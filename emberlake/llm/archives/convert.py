"""Convert a crawl's ARC files to WARC, and read WARC files into a DataFrame.

Each file is processed as a unit and held in memory in its stored form; crawlers roll files over at
about 100 MB. Duplicate payloads are detected across the crawl by shuffling only their digests.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    format_string,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlake.llm.archives import warc
from emberlake.llm.archives.arc import read_arc
from emberlake.llm.archives.stream import ArchiveStream
from emberlake.llm.frames import lookup
from emberlake.operators.groups import broadcast_if_small
from emberlake.sources.text_files import write_documents
from emberlake.storage.scratch import ScratchSpace, materialize

MIN_REVISIT_BYTES = 100

_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 512
_CAPTURE_SCHEMA = (
    "name string, offset long, record_id string, target_uri string, date string,"
    " http_headers string, payload_bytes long, payload_digest string, damaged boolean"
)
_RECORD_SCHEMA = (
    "name string, record_id string, record_type string, target_uri string, date string,"
    " content_type string, refers_to string, payload_digest string, http_headers string,"
    " payload binary, intact boolean"
)


def read_archive_files(
    spark: SparkSession, directory: str, extension: str
) -> DataFrame:
    """Recursively read files with the given extension, gzipped or not, as `name, content` rows."""
    options = {
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
        "recursiveFileLookup": "true",
    }
    files = spark.read.format("binaryFile").options(**options).load(directory)
    return files.selectExpr("_metadata.file_name AS name", "content")


def convert_to_warc(
    arc_files: DataFrame,
    output_dir: str,
    order_by: Column | str = "date",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Convert each `name, content` row to a `.warc.gz` file in `output_dir`, record for record.

    HTTP captures with identical payloads of at least `min_revisit_bytes` are deduplicated: the first
    is written as a response and the rest as revisits of it. They are ranked by `order_by`, an
    expression over `date`, `target_uri` and `http_headers`; ties are broken by file and offset.

    Output names include a hash of the input's name and content, and each file is written atomically.
    Retries, reruns and duplicate rows are therefore idempotent, and inputs that only share a name
    don't collide. Null names are allowed and other columns are ignored. Content that is null or has
    no records produces no file. For a corrupt file, the readable part is converted. The input is
    read twice and must not change between reads.

    Returns a row per input: output `name`, `captures` and `revisits` counts, and a `damaged` flag.
    """
    stem = regexp_extract(
        coalesce("name", lit("")), r"([\w-]{0,100})(\.arc)?(\.gz)?$", 1
    )
    output_name = format_string("%016x-%s.warc.gz", xxhash64("name", "content"), stem)
    files = arc_files.where("content IS NOT NULL").select(
        output_name.alias("name"), "content"
    )

    def convert_file(file: dict) -> Iterator[dict]:
        originals = dict(file["revisits"] or [])
        arc_records = read_arc(ArchiveStream(file["content"]))
        warc_records = (
            warc.from_arc(rec, file["name"], originals.get(rec.offset))
            for rec in arc_records
        )
        if content := b"".join(
            record.compressed(compression_level) for record in warc_records
        ):
            yield {"name": file["name"], "text": content}

    with ScratchSpace(arc_files.sparkSession) as scratch:
        is_eligible = (col("http_headers") != "") & (
            col("payload_bytes") >= min_revisit_bytes
        )
        captures = _flat_map_files(
            files, _iter_capture_rows, _CAPTURE_SCHEMA
        ).withColumns(
            {"rank": struct(order_by, "name", "offset"), "eligible": is_eligible}
        )
        captures = scratch.save(captures.drop("http_headers"))
        revisits = scratch.save(_find_revisits(captures.where("eligible"), scratch))
        with_revisits = files.join(broadcast_if_small(revisits), "name", "left")
        write_documents(
            _flat_map_files(with_revisits, convert_file, "name string, text binary"),
            output_dir,
        )

        file_stats = captures.groupBy("name").agg(
            count_distinct("offset").alias("captures"),
            bool_or("damaged").alias("damaged"),
        )
        report = file_stats.join(revisits, "name", "left")
        revisit_count = coalesce(array_size(map_keys("revisits")), lit(0)).alias(
            "revisits"
        )
        return materialize(report.select("name", "captures", revisit_count, "damaged"))


def read_warc_records(warc_files: DataFrame) -> DataFrame:
    """Parse `name, content` files into one row per record, splitting `http_headers` from `payload`.

    A record is `intact` unless its block is shorter than declared or fails its SHA-256 hex digest.
    A revisit has an empty payload, and its `refers_to` holds the ID of the original record.
    """
    files = warc_files.where("content IS NOT NULL").select("name", "content")
    return _flat_map_files(files, _iter_record_rows, _RECORD_SCHEMA)


def _flat_map_files(
    files: DataFrame, map_fn: Callable[[dict], Iterator[dict]], ddl: str
) -> DataFrame:
    """Apply `map_fn` to each file and emit the resulting rows in size-bounded Arrow batches."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row_index in range(len(batch)):
                for row in map_fn(batch.slice(row_index, 1).to_pylist()[0]):
                    rows.append(row)
                    size += _ROW_OVERHEAD_BYTES + sum(
                        len(v) for v in row.values() if isinstance(v, bytes)
                    )
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(map_batches, ddl)


def _iter_capture_rows(file: dict) -> Iterator[dict]:
    """Yield one row per capture, then a final row with the file's `damaged` flag."""
    stream = ArchiveStream(file["content"])
    for record in read_arc(stream):
        if not record.is_version_block:
            http_headers, payload = warc.split_http(record.content)
            yield {
                "name": file["name"],
                "offset": record.offset,
                **warc.get_record_identity(record, file["name"]),
                "http_headers": http_headers.decode("latin-1"),
                "payload_bytes": len(payload),
                "payload_digest": warc.compute_digest(payload),
            }
    yield {"name": file["name"], "damaged": stream.damaged}


def _find_revisits(captures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build a per-file map from each duplicate capture's offset to the identity of its original."""
    original = min_by(struct("record_id", "target_uri", "date"), "rank").alias(
        "original"
    )
    payloads = captures.groupBy("payload_digest").agg(
        original, count("*").alias("copies")
    )
    originals = scratch.save(payloads.where("copies > 1"))
    with_originals = lookup(captures, originals, "payload_digest", "record_id")
    entries = collect_set(struct("offset", "original"))
    return (
        with_originals.where("record_id != original.record_id")
        .groupBy("name")
        .agg(map_from_entries(entries).alias("revisits"))
    )


def _iter_record_rows(file: dict) -> Iterator[dict]:
    for fields, block in warc.read_warc(ArchiveStream(file["content"])):
        is_http = fields.get("content-type", "").startswith("application/http")
        http_headers, payload = warc.split_http(block) if is_http else (b"", block)
        actual = warc.compute_digest(block)
        expected = fields.get("warc-block-digest", "").lower()
        can_verify_digest = expected.startswith("sha256:") and len(expected) == len(
            actual
        )
        is_complete = fields.get("content-length") == str(len(block))
        yield {
            "name": file["name"],
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "content_type": fields.get("content-type"),
            "refers_to": fields.get("warc-refers-to"),
            "payload_digest": fields.get("warc-payload-digest"),
            "http_headers": http_headers.decode("latin-1"),
            "payload": payload,
            "intact": is_complete and (expected == actual or not can_verify_digest),
        }
