"""Near-duplicate detection by min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013), verified on full shingle sets."""

from quotemill.llm.near_duplicates.groups import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from quotemill.llm.near_duplicates.signatures import Resemblance

__all__ = ["Resemblance", "drop_near_duplicates", "near_duplicate_groups"]
