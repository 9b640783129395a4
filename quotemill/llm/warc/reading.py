"""Reading WARC archives, one task per file or batch of files."""

import io
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, length, sha2, struct

from quotemill.llm.batches import SLICE_BYTES, Columns, map_batches
from quotemill.llm.files import open_file, tasks_can_open
from quotemill.llm.warc.frames import (
    DATA_MAGIC,
    DICTIONARY_MAGIC,
    SKIPPABLE_HEADER_BYTES,
    CorruptArchiveError,
    Frame,
    read_frames,
)
from quotemill.llm.warc.records import PAGE_ID_FIELD, parse_record
from quotemill.operators.joins import lookup
from quotemill.sources.paths import HadoopPath

MAX_RECORD_BYTES = 1 << 30

_COLUMN_NAMES = ("path", "offset", "length", "fields", "payload", "error")
_SCHEMA = "path string, offset long, length long, fields map<string, string>, payload binary, error string"


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the `.warc.zst` files at or below `path` into a DataFrame with one row per record.

    The columns are the frame's `path`, `offset` and `length`, the header `fields` keyed by lowercase name, `payload`
    and `error`, plus the derived `record_type`, `record_id`, `refers_to`, `url`, `page_id`, `payload_bytes` and
    `payload_digest` (SHA-256 of the stored payload). If `strict`, corrupt data or a record larger than
    `max_record_bytes` fails the job. Otherwise it produces a row with an `error`, and reading resumes at the next frame.

    Tasks stream their files. On filesystems that only Spark can access, Spark loads each file in full for the task.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    input_columns = (
        ["path"] if tasks_can_open(HadoopPath(spark, path).uri) else ["path", "content"]
    )
    records = map_batches(
        files.select(input_columns),
        partial(_read_files, strict, max_record_bytes),
        _SCHEMA,
    )
    fields = col("fields")
    return records.withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to": fields["warc-refers-to"],
            "url": fields["warc-target-uri"],
            "page_id": fields[PAGE_ID_FIELD.lower()].try_cast("long"),
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha2("payload", 256),
        }
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an `original` struct with the given `columns` of the response each revisit refers to, or null if unmatched.

    `records` is scanned three times, so materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.filter(col("record_type") == "response").groupBy(
        col("record_id").alias("refers_to")
    )
    originals = responses.agg(first(struct(*columns)).alias("original"))
    revisits = lookup(records.filter(is_revisit), originals, ["refers_to"], "left")
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _read_files(
    strict: bool, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, n_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        with (
            io.BytesIO(file["content"])
            if "content" in file
            else open_file(file["path"])
        ) as stream:
            for frame, fields, payload, error in _read_records(stream, limit):
                if error and strict:
                    raise CorruptArchiveError(
                        f"{file['path']} at byte {frame.offset}: {error}"
                    )
                rows.append(
                    (
                        file["path"],
                        frame.offset,
                        len(frame.content),
                        fields,
                        payload,
                        error,
                    )
                )
                n_bytes += len(file["path"]) + len(frame.content) + len(payload or b"")
                if n_bytes >= SLICE_BYTES:
                    yield dict(zip(_COLUMN_NAMES, zip(*rows, strict=True), strict=True))
                    rows, n_bytes = [], 0
    if rows:
        yield dict(zip(_COLUMN_NAMES, zip(*rows, strict=True), strict=True))


def _read_records(
    stream: BinaryIO, limit: int
) -> Iterator[tuple[Frame, dict | None, bytes | None, str | None]]:
    """Yield (frame, fields, payload, error) tuples, loading dictionary frames and ignoring other skippable frames."""
    decompressor = zstandard.ZstdDecompressor()
    for frame in read_frames(stream, limit):
        try:
            if frame.error:
                raise CorruptArchiveError(frame.error)
            if frame.content.startswith(DICTIONARY_MAGIC):
                decompressor = _build_decompressor(
                    frame.content[SKIPPABLE_HEADER_BYTES:], limit
                )
            elif not frame.skippable:
                yield frame, *parse_record(
                    _decompress(decompressor, frame.content, limit)
                ), None
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            yield frame, None, None, str(error)


def _build_decompressor(dictionary: bytes, limit: int) -> zstandard.ZstdDecompressor:
    """Build a decompressor from `dictionary`, which may itself be compressed."""
    if dictionary.startswith(DATA_MAGIC):
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary, limit)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, limit: int
) -> bytes:
    """Decompress a frame and verify its checksum and declared size, without trusting that size for allocation."""
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > limit:
            raise CorruptArchiveError(f"the record is longer than {limit} bytes")
    return bytes(content)
