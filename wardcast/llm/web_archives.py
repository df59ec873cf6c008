"""Read and write Zstandard-compressed WARC files on any filesystem that Spark supports."""

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast.llm import zstd_frames
from wardcast.llm.batches import SLICE_BYTES, slice_by_bytes
from wardcast.llm.expressions import null_to_empty
from wardcast.llm.warc_records import build_page_record, parse_record
from wardcast.session import map_concurrently
from wardcast.sources import filesystem
from wardcast.sources.workspace import materialize, materialize_coalesced

UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=timezone.utc)

_RECORD_SCHEMA = """
    file string, offset long, error string, record_id string, record_type string, date string,
    page_id long, url string, original_record_id string, payload_digest string, payload_bytes long
"""
# Headers and page boilerplate benefit most from a dictionary, and come at the start of a record.
_SAMPLE_BYTES = 1 << 14


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_DATE,
    level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. Null ids sort lowest; rows
    that tie for the largest id are all responses. Null HTML is written as an empty payload. URLs
    are percent-encoded where a header requires it, and an empty URL reads back as null.

    Each task writes one ``.warc.zst`` file with its own dictionary. Spark commits the files, so a
    retried task leaves no partial or duplicate records.
    """
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    # The text writer appends a newline to each row, which becomes this skippable frame's content.
    row_suffix = zstd_frames.build_skippable_frame(b"\n")[:-1]

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            for chunk in slice_by_bytes(batch["payload"]):
                records = [
                    build_page_record(**page, date=date)
                    for page in batch[chunk].to_pylist()
                ]
                dict_frame = b""
                if compressor is None:
                    samples = [record[:_SAMPLE_BYTES] for record in records]
                    dict_frame, compressor = zstd_frames.start_archive(samples, level)
                frames = b"".join(
                    [dict_frame, *map(compressor.compress, records), row_suffix]
                )
                yield pa.record_batch({"frames": [frames]})

    frames = _with_originals(pages, min_revisit_bytes).mapInArrow(
        compress, "frames binary"
    )
    frames.select(F.col("frames").cast("string")).write.text(
        output_dir, "none", lineSep="\n"
    )
    spark = pages.sparkSession
    map_concurrently(
        spark,
        lambda path: filesystem.rename(
            spark, path, f"{path.removesuffix('.txt')}.warc.zst"
        ),
        filesystem.glob(spark, f"{output_dir}/part-*.txt"),
    )


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the ``.warc.zst`` files in a directory or glob pattern, returning one row per record.

    Each row has the record's ``file`` and ``offset``, its main header fields, and its payload size
    and base32 SHA-1. If ``payloads`` is true, the payload bytes are included too. Revisit records
    have no payload. Corrupt data neither fails the job nor is silently dropped: an undecodable
    frame, or a record with an invalid header, length or digest, produces a row with only its
    location and the ``error``.

    Each task buffers one compressed file, which Spark limits to 2 GB, and a few decoded records.
    """
    schema = StructType.fromDDL(
        _RECORD_SCHEMA + (", payload binary" if payloads else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for frame in zstd_frames.read_frames(content.as_py(), max_record_bytes):
                    rows.append(
                        {"file": file, "offset": frame.offset, **_parse_frame(frame)}
                    )
                    buffered_bytes += len(frame.content or file)
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.zst")
    return files.select("path", "content").mapInArrow(decode, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit record's payload columns from the response it references.

    Adds ``refers_to``, the response's ``page_id``. These columns are null for a revisit whose
    response is missing. The records are materialized first so that the files are decoded only once.
    """
    records = materialize(records, "records")
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*payload_cols)
    originals = (
        records.where("record_type = 'response'")
        .selectExpr(
            "record_id AS original_record_id", "page_id AS refers_to", *payload_cols
        )
        .dropDuplicates(["original_record_id"])
        .join(revisits.select("original_record_id").distinct(), "original_record_id")
    )
    originals = materialize_coalesced(originals, "responses")
    resolved = revisits.join(originals, "original_record_id", "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and, for revisits, the ``original`` id and URL."""
    hashed_pages = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
        F.unhex(F.sha2(null_to_empty("html"), 256)).alias("content"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    return hashed_pages.join(
        materialize_coalesced(originals, "originals"), "content", "left"
    ).select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("original")).alias("original"),
    )


def _parse_frame(frame: zstd_frames.DecodedFrame) -> dict:
    if frame.error:
        return {"error": frame.error}
    try:
        return parse_record(frame.content)
    except ValueError as error:
        return {"error": f"invalid record: {error}"}
