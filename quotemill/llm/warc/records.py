"""Formatting and validating single WARC records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

from quotemill.llm.warc.frames import CorruptArchiveError

# Extension field that links a record to its source row.
PAGE_ID_FIELD = "Page-ID"

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, and the content block without its HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting `fields` that are None and adding the Content-Length of `block`."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(
        [_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return b"".join([header, _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse exactly one record, validating its version, required fields, length and digests."""
    header, _, rest = content.partition(_BLANK_LINE)
    version, *lines = _HEADER_CONTINUATION.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise CorruptArchiveError("the record has no known version line")
    if not all(":" in line for line in lines):
        raise CorruptArchiveError("a header line has no colon")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if missing := [name for name in _REQUIRED_FIELDS if not fields.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")
    if not rest.endswith(_BLANK_LINE):
        raise CorruptArchiveError("the record does not end in a blank line")

    payload = block = rest.removesuffix(_BLANK_LINE)
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptArchiveError(
            f"Content-Length does not match the block of {len(block)} bytes"
        )
    if fields.get("content-type", "").lower().startswith("application/http"):
        separator = _END_OF_HTTP_HEADERS.search(block)
        payload = block[separator.end() :] if separator else b""
    _verify_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _verify_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload)


def _verify_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    """Verify `content` against the hex or base32 digest in a header field. Unknown algorithms are skipped."""
    label, _, expected = fields.get(field_name, "").lower().partition(":")
    if (algorithm := label.replace("-", "")) in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptArchiveError(f"{field_name} does not match")
