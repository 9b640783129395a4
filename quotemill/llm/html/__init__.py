"""Extract the main text of web pages, removing boilerplate with a minimum cut over their text blocks."""

from quotemill.llm.html.classifier import BlockClassifier, fit_block_classifier
from quotemill.llm.html.extraction import extract_main_text

__all__ = ["BlockClassifier", "extract_main_text", "fit_block_classifier"]
