"""Writing pages to WARC archives, with payload deduplication."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    when,
)

from quotemill.llm.batches import Columns, map_batches, slice_batches
from quotemill.llm.files import published_file, require_empty_folder
from quotemill.llm.warc.frames import dictionary_frame
from quotemill.llm.warc.records import PAGE_ID_FIELD, format_record
from quotemill.operators.joins import broadcast_if_small
from quotemill.sources.paths import HadoopPath

MIN_REVISIT_BYTES = 100
DICTIONARY_BYTES = 32 << 10
# Each archive's dictionary is trained on its first records, until they reach this many bytes.
TRAINING_BYTES = 1 << 20

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one record per row of `pages` (page_id, url, html) to `path`, which must be a new or empty folder.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the row with the lowest page id (nulls last) becomes a response, and the rest become revisits of it.
    Rows tied for the lowest id all become responses. A null url is written as about:blank. Each task writes one archive
    atomically. Returns the number of records written. Other columns are ignored, and an empty DataFrame produces a
    folder with no archives.
    """
    folder = require_empty_folder(HadoopPath(pages.sparkSession, path))
    payload = coalesce("html", lit("")).cast("binary")
    url = make_valid_utf8(coalesce("url", lit("about:blank")))
    hashed_pages = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )

    sort_key = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    by_digest = hashed_pages.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min(sort_key).alias("original"), count("*").alias("copies")
    ).filter(col("copies") > 1)
    with_originals = hashed_pages.join(
        broadcast_if_small(originals.drop("copies")), "digest", "left"
    ).withColumn(
        "original",
        when(~col("page_id").eqNullSafe(col("original.page_id")), col("original")),
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record_counts = map_batches(
        with_originals, partial(_write_archive, folder.uri, date), "n_records long"
    )
    n_records = record_counts.agg(F.sum("n_records")).first()[0] or 0
    (folder / "_SUCCESS").create()
    return n_records


def _write_archive(
    folder_uri: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    records = (
        _format_page_record(date, **row)
        for batch in slice_batches(batches, column="payload")
        for row in batch.to_pylist()
    )
    training_records, n_bytes = [], 0
    while n_bytes < TRAINING_BYTES and (record := next(records, None)):
        training_records.append(record)
        n_bytes += len(record)
    if not training_records:
        return

    dictionary = _train_dictionary(training_records)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    n_records = 0
    with published_file(
        folder_uri, f"pages-{TaskContext.get().partitionId():06d}.warc.zst"
    ) as file:
        if dictionary:
            file.write(dictionary_frame(dictionary.as_bytes()))
        for record in chain(training_records, records):
            file.write(compressor.compress(record))
            n_records += 1
    yield {"n_records": [n_records]}


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few records. The format does not require one."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=256, d=8, split_point=1.0
        )
    except zstandard.ZstdError:
        return None


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(fields, http_headers.encode() + (b"" if original else payload))


def _record_id(page_id: int | None, url: str, digest: str) -> str:
    """Derive a deterministic id from the page, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _escape_url(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: f"%{ord(match[0]):02X}", url)
