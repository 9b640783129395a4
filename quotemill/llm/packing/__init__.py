"""Sequence packing along a space-filling curve, so that similar documents share a training sequence."""

from quotemill.llm.packing.curve import Curve
from quotemill.llm.packing.sequences import assemble_sequences, pack_documents

__all__ = ["Curve", "assemble_sequences", "pack_documents"]
