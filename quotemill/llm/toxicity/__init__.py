"""Toxicity scoring with weak supervision (Ratner, De Sa, Wu, Selsam and Ré, 2016)."""

from quotemill.llm.toxicity.classifier import (
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)

__all__ = ["ToxicityModel", "score_toxicity", "train_toxicity_model"]
