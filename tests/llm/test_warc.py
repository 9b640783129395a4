import base64
import hashlib
import os

import pytest
import zstandard
from pyspark.errors import PythonException

from quotemill.llm.files import published_file
from quotemill.llm.warc import read_archives, reading, resolve_revisits, write_archives
from quotemill.llm.warc.frames import CorruptArchiveError
from quotemill.llm.warc.records import parse_record
from tests.llm.corpus import collect_sorted_by_id, make_edge_case_texts, prose, table

HEADER = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2025-01-01T00:00:00Z\r\n"


def record(block: bytes, more_fields: bytes = b"") -> bytes:
    return (
        HEADER
        + more_fields
        + b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    )


def skippable(magic_variant: int, content: bytes) -> bytes:
    return (
        (0x184D2A50 + magic_variant).to_bytes(4, "little")
        + len(content).to_bytes(4, "little")
        + content
    )


def test_payloads_round_trip_with_dictionary_compression(spark, tmp_path):
    adversarial_texts = [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        os.urandom(300_000).hex(),
    ]
    texts = [
        *(f"<p>{prose(seed, 200)}</p>" for seed in range(60)),
        *make_edge_case_texts(),
        *adversarial_texts,
    ]
    pages = table(
        spark,
        "pages",
        [
            (index, f"https://example.org/{index}", text)
            for index, text in enumerate(texts)
        ],
    )
    archive_dir = tmp_path / "with space"
    assert write_archives(pages.coalesce(1), str(archive_dir)) == len(texts)

    records = read_archives(spark, str(archive_dir)).select(
        "page_id", "payload", "offset", "length"
    )
    assert collect_sorted_by_id(records, "payload") == [
        (text or "").encode() for text in texts
    ]

    (content,) = (file.read_bytes() for file in archive_dir.glob("*.warc.zst"))
    offset, length = collect_sorted_by_id(records, "offset", "length")[0]
    assert content[:offset] == skippable(13, content[8:offset])
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8:offset])
    )
    assert decompressor.decompress(content[offset : offset + length]).startswith(
        b"WARC/1.1\r\nWARC-Type: response"
    )
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(content[offset : offset + length])
    with pytest.raises(FileExistsError):
        write_archives(pages, str(archive_dir))


def test_revisit_records_require_payload_of_at_least_100_bytes(spark, tmp_path):
    long_text, short_text = "é" * 50, "e" * 99
    rows = [
        (3, "c", long_text),
        (2, "a\r\nX: y", long_text),
        (2, "b", long_text),
        (None, None, long_text),
    ]
    rows += [(4, "d", short_text), (5, "e", short_text)]
    write_archives(table(spark, "pages", rows), str(tmp_path))
    resolved = resolve_revisits(
        read_archives(spark, str(tmp_path)), ["url", "payload_bytes"]
    )
    assert set(
        resolved.select(
            "page_id", "url", "record_type", "payload_bytes", "original"
        ).collect()
    ) == {
        (2, "a%0D%0AX:%20y", "response", 100, None),
        (2, "b", "response", 100, None),
        (3, "c", "revisit", 0, ("a%0D%0AX:%20y", 100)),
        (None, "about:blank", "revisit", 0, ("a%0D%0AX:%20y", 100)),
        (4, "d", "response", 99, None),
        (5, "e", "response", 99, None),
    }


@pytest.mark.parametrize("streamed", [True, False])
def test_reads_third_party_archive(spark, tmp_path, monkeypatch, streamed):
    monkeypatch.setattr(reading, "tasks_can_open", lambda uri: streamed)
    blocks = [prose(seed, 100).encode() for seed in range(40)] + [bytes(500_000)]
    dictionary = zstandard.train_dictionary(2000, list(map(record, blocks[:-1])))
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    digests = [
        b"WARC-Block-Digest:\r\n sha1:%s\r\n"
        % base64.b32encode(hashlib.sha1(block).digest())
        for block in blocks
    ]
    frames = [
        compressor.compress(record(*args)) + skippable(0, b"note")
        for args in zip(blocks, digests, strict=True)
    ]
    (tmp_path / "a.warc.zst").write_bytes(
        skippable(13, zstandard.compress(dictionary.as_bytes())) + b"".join(frames)
    )
    assert (
        collect_sorted_by_id(
            read_archives(spark, str(tmp_path)).select("offset", "payload"), "payload"
        )
        == blocks
    )


def test_reports_corruption_without_affecting_valid_records(spark, tmp_path):
    # The archive is corrupted on purpose.
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid = compress(record(b"fine"))
    parts = [
        valid,
        valid[:-1] + bytes([valid[-1] ^ 1]),
        b"stray bytes",
        valid,
        compress(record(bytes(9999))),
        valid[:-9],
    ]
    (tmp_path / "a.warc.zst").write_bytes(b"".join(parts))

    permissive_df = read_archives(
        spark, str(tmp_path), strict=False, max_record_bytes=5000
    ).drop("path")
    payloads, errors = zip(
        *collect_sorted_by_id(permissive_df, "payload", "error"), strict=True
    )
    assert payloads == (b"fine", None, None, b"fine", None, None)
    for error, expected in zip(
        filter(None, errors),
        ["checksum", "no frame", "longer than", "cut off"],
        strict=True,
    ):
        assert expected in error
    with pytest.raises(PythonException, match=f"at byte {len(valid)}"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (record(b"abc").replace(b"1.0", b"9.9"), "version"),
        (record(b"abc").replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (record(b"abc", b"no colon\r\n"), "colon"),
        (record(b"abc").replace(b"Length: 3", b"Length: 4"), "Content-Length"),
        (record(b"abc") * 2, "Content-Length"),
        (record(b"abc")[:-2], "blank line"),
        (record(b"abc", b"WARC-Payload-Digest: sha256:00\r\n"), "digest"),
    ],
)
def test_rejects_malformed_record(content, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        parse_record(content)


def test_partial_write_from_failed_task_is_not_visible_to_readers(spark, tmp_path):
    frame = zstandard.compress(record(b"whole"))
    with pytest.raises(KeyboardInterrupt), published_file(
        f"file:{tmp_path}", "a.warc.zst"
    ) as file:
        file.write(frame[:9])
        raise KeyboardInterrupt
    for _ in range(2):
        with published_file(f"file:{tmp_path}", "a.warc.zst") as file:
            file.write(frame)
    assert collect_sorted_by_id(read_archives(spark, str(tmp_path)), "payload") == [
        b"whole"
    ]
