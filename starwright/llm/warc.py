"""Write web pages as WARC archives, and read archives in parallel, recovering valid records from corrupt files."""

import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starwright.llm.corpus import prepare_workers
from starwright.llm.warc_records import (
    MAX_RECORD_BYTES,
    ArchiveSegment,
    compress_record,
    digest,
    recover_records,
)
from starwright.operators.joins import broadcast_if_small, splittable_join
from starwright.session import map_concurrently
from starwright.sources import files
from starwright.sources.scratch import materialize, materialize_with_metrics

# Archives are read in splits of this many bytes.
SPLIT_BYTES = 256 << 20

# File systems on which tasks have random access to an archive through Arrow.
_SEEKABLE_SCHEMES = ("file:", "hdfs:", "s3:", "s3a:", "s3n:", "gs:")

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_GZIP_MEMBER = zlib.compress(b"", wbits=31)
_BATCH_BYTES = 4 << 20
_SEGMENT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "problem": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to `.warc.gz` files in `folder`, which must not exist.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the smallest ID becomes a response record and its duplicates become revisit records. The ID is stored
    in the `WARC-Page-ID` header. A row with a null ID is always a response, and duplicate rows produce duplicate
    records. A missing URL defaults to `about:blank`.

    Pages are never truncated, other columns are ignored, and an empty DataFrame produces an empty archive.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    hashes = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "content"
        )
    )
    originals = hashes.groupBy("content").agg(F.min("page_id").alias("original"))
    revisits = (
        splittable_join(hashes, originals, "content")
        .where("page_id != original")
        .distinct()
    )
    records = hashed_pages.join(
        broadcast_if_small(materialize(revisits, "revisits")),
        ["page_id", "content"],
        "left",
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                _build_gzip_member(fetched_at, level, **page)
                for page in batch.to_pylist()
            ]
            yield pa.record_batch([pa.array(members, pa.binary())], names=["member"])

    # Spark's text writer passes bytes through and commits each task once, on any file system. It always appends a
    # line separator, so use each gzip member's trailing zero byte as that separator.
    prepare_workers(spark)
    records.mapInArrow(encode, "member binary").select(
        F.col("member").cast("string")
    ).write.text(folder, lineSep="\0")
    part_files = [
        f"{folder}/{name}"
        for name in files.list_names(spark, folder)
        if name.endswith(".txt")
    ]
    map_concurrently(spark, partial(_rename_to_warc, spark), part_files)


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = SPLIT_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read all records and corrupt byte ranges (gaps) from the archives under `path`, plain or gzipped per record.

    Each row covers the byte range [`start`, `end`) of a `file`. Together, the rows cover every byte except those of
    empty gzip members. Record rows have `headers`, keyed by lowercase name, and a `payload`. Gap rows instead have a
    `problem`, the error found at the start of the gap. A gap that spans splits is returned as adjacent rows. A gzip
    member with both valid and corrupt records yields the valid records and is also reported as a gap.

    Splits of `split_bytes` are opened through Arrow, which supports local and shared disks, HDFS, S3 and GCS. On other
    file systems, or if `split_bytes` is None, Spark reads each file whole, so it must be under 2 GB and fit in a task's
    memory.
    """
    prepare_workers(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .where("length > 0")
    )
    read = partial(_read, max_record_bytes)
    schema = from_arrow_schema(_SEGMENT_SCHEMA)
    if split_bytes is None or not files.qualify(spark, path).startswith(
        _SEEKABLE_SCHEMES
    ):
        return listing.selectExpr(
            "path AS file", "0 AS start", "length AS end", "content"
        ).mapInArrow(read, schema)
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    splits = listing.select(
        F.col("path").alias("file"), "length", starts.alias("start")
    )
    splits = splits.withColumn("end", F.least(F.col("start") + split_bytes, "length"))
    splits, metrics = materialize_with_metrics(splits, "splits", count=F.count("*"))
    num_partitions = max(1, metrics["count"])

    # Align each split to the end of the preceding records, so an archive nested in a payload is not parsed as records.
    non_final_splits = splits.where("end < length").repartition(num_partitions)
    record_ends = non_final_splits.mapInArrow(
        partial(_find_last_record_ends, max_record_bytes),
        "file string, start bigint, reach bigint",
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.greatest("start", F.max("reach").over(preceding_window))
    aligned_splits = splits.join(record_ends, ["file", "start"], "left").select(
        "file", start.alias("start"), "end"
    )
    return aligned_splits.repartition(num_partitions).mapInArrow(read, schema)


def quarantined_gaps(segments: DataFrame) -> DataFrame:
    """Return the corrupt ranges from `read_warc` as `file`, `start`, `end` and `problem`, merging adjacent ranges."""
    window = Window.partitionBy("file").orderBy("start")
    is_gap_start = ~F.lag("end").over(window).eqNullSafe(F.col("start"))
    gaps = segments.where("problem IS NOT NULL").withColumn("opens", is_gap_start)
    return (
        gaps.withColumn("gap", F.count_if("opens").over(window))
        .groupBy("file", "gap")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min_by("problem", "start").alias("problem"),
        )
        .drop("gap")
    )


def _build_gzip_member(
    date: str,
    level: int,
    page_id: int | None,
    content: bytes,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    """Serialize a page as a gzipped WARC record, omitting the trailing zero byte that the writer appends."""

    def build_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id}/{content.hex()}').urn}>"

    is_revisit = original is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Page-ID": page_id,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(original) if is_revisit else None,
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER.format(len(payload)).encode() + (
        b"" if is_revisit else payload
    )
    member = compress_record(headers, block, level)
    # The last byte is the most significant byte of the uncompressed size, so it is zero for records under 16 MiB.
    return (member if member[-1] == 0 else member + _EMPTY_GZIP_MEMBER)[:-1]


def _rename_to_warc(spark: SparkSession, part: str) -> None:
    file_system, source = files.get_fs_and_path(spark, part)
    if not file_system.rename(
        source, files.get_fs_and_path(spark, f"{part.removesuffix('.txt')}.warc.gz")[1]
    ):
        raise OSError(f"Could not rename {part}")


def _open_archive(split: dict) -> BinaryIO:
    if "content" in split:
        return io.BytesIO(split["content"])
    file_system, path = FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(split["file"], safe="/:@"))
    )
    return io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES)


def _read_segments(max_record_bytes: int, split: dict) -> Iterator[ArchiveSegment]:
    with _open_archive(split) as archive:
        yield from recover_records(
            archive, split["start"], split["end"], max_record_bytes
        )


def _iter_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (split for batch in batches for split in batch.to_pylist())


def _find_last_record_ends(
    max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the end offset of the last record that starts in each split."""
    for split in _iter_splits(batches):
        segments = _read_segments(max_record_bytes, split)
        last_end = max(
            (
                segment.end
                for segment in segments
                if segment.records or not segment.problem
            ),
            default=0,
        )
        yield pa.RecordBatch.from_pylist(
            [{"file": split["file"], "start": split["start"], "reach": last_end}]
        )


def _read(
    max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in _iter_splits(batches):
        for segment in _read_segments(max_record_bytes, split):
            location = {
                "file": split["file"],
                "start": segment.start,
                "end": segment.end,
            }
            rows += [location | vars(record) for record in segment.records]
            if segment.problem:
                rows.append(location | {"problem": segment.problem})
            buffered_bytes += (
                segment.end
                - segment.start
                + sum(len(record.payload) for record in segment.records)
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
