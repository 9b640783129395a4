"""Zstandard-compressed WARC archives: one frame per record, and a dictionary in a leading skippable frame."""

from quotemill.llm.warc.reading import read_archives, resolve_revisits
from quotemill.llm.warc.writing import write_archives

__all__ = ["read_archives", "resolve_revisits", "write_archives"]
