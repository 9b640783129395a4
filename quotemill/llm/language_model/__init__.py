"""An unpruned, interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1999), trained with Spark."""

from quotemill.llm.language_model.counting import train_language_model
from quotemill.llm.language_model.model import LanguageModel, score_documents

__all__ = ["LanguageModel", "score_documents", "train_language_model"]
