"""Convert labelling function votes to soft labels and use them to train a text-only linear classifier."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from quotemill.llm.arrays import to_list_array, bounds_from_lengths
from quotemill.llm.batches import Columns, map_texts
from quotemill.llm.documents import deterministic_uniform, sanitize_text, with_labels
from quotemill.llm.linear import SparseMatrix, bit_matrix, fit_logistic, sigmoid
from quotemill.llm.tables import materialize_to_parquet
from quotemill.llm.toxicity.copies import with_duplicate_weights
from quotemill.llm.toxicity.cues import first_cue_indices, mine_lexicon
from quotemill.llm.toxicity.label_model import LabelModel, fit_label_model
from quotemill.llm.toxicity.voters import LEXICON_CUES, LabellingFunctions
from quotemill.llm.words import TokenizedTexts
from quotemill.sources.scratch import scratch_space

# Features shared by all cues: intercept, text length, and hit count (three threshold indicators and a log term).
# None identifies a hit's source lexicon, or the classifier would mimic the labelling functions and learn no new words.
_SHARED_FEATURES = 6
_SHARED_PRECISION, _CUE_PRECISION = 0.05, 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's `cues` and `coefficients`, plus the labelling functions and label model used to train it."""

    voters: LabellingFunctions
    label_model: LabelModel
    cues: tuple[str, ...]
    coefficients: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Train a model on `docs` and `labels` (doc_id, toxic). The labels may cover few or no documents.

    A lexicon is mined from all labelled documents, and the label model is fitted to the votes on all documents. The
    classifier is then fitted to the soft labels of at most `max_examples` documents, sampled by hash. Its features
    include all cues that are significant in the sample, so it learns words the labelling functions do not cover. In
    both the labelled set and the sample, each group of exact or near duplicates has the weight of one document.
    """
    texts = with_labels(docs.select("doc_id", sanitize_text()), labels, "toxic", "left")
    sample_key = deterministic_uniform("doc_id", "text")
    has_label = col("label").isNotNull()
    is_sampled = sample_key < max_examples / max(docs.count(), 1)
    pool = texts.filter(has_label | is_sampled).select(
        sample_key.alias("draw"), is_sampled.alias("drawn"), "label", "text"
    )

    with scratch_space(docs.sparkSession, "toxicity") as scratch_dir:
        pool = with_duplicate_weights(
            materialize_to_parquet(
                pool.withColumn("doc_id", monotonically_increasing_id()),
                scratch_dir / "pool",
            )
        )
        labelled = pool.filter(has_label).select(
            "label", col("labelled_weight").alias("weight"), "text"
        )
        voters = LabellingFunctions(
            tuple(
                mine_lexicon(labelled.withColumn("target", col("label").cast("double")))
            )
        )
        unlabelled = texts.filter(~has_label).select(
            "label", lit(1.0).alias("weight"), "text"
        )
        label_model = _fit_label_model_from_texts(labelled.union(unlabelled), voters)

        sample = pool.filter("drawn").select(
            "draw", "label", col("drawn_weight").alias("weight"), "text"
        )
        soft_labelled = map_texts(
            sample,
            partial(_predict_soft_labels, voters, label_model),
            "text string, posterior double",
        )
        examples = soft_labelled.select(
            "draw", "weight", "text", coalesce("label", "posterior").alias("target")
        )
        examples = materialize_to_parquet(examples, scratch_dir / "examples")
        sample_cues = mine_lexicon(examples.drop("draw"))
        cues = tuple(
            dict.fromkeys(
                [*LEXICON_CUES, *(cue for cue, _ in [*sample_cues, *voters.mined])]
            )
        )
        return ToxicityModel(
            voters, label_model, cues, _fit_classifier(examples, cues, max_examples)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and the toxicity probability `score` for each row, in a single pass without a shuffle.

    Null or empty text is scored as having no cues, and duplicate rows get the same score. Texts are never truncated,
    extra columns are ignored, and empty input returns no rows.
    """
    cues = model.cues
    coefficients = model.coefficients

    def score_batch(texts: pa.Array) -> Columns:
        return {
            "score": sigmoid(
                _to_sparse_matrix(
                    **_extract_features(cues, texts), width=len(coefficients)
                )
                @ coefficients
            )
        }

    return map_texts(
        docs.select("doc_id", sanitize_text()), score_batch, "score double"
    )


def _fit_label_model_from_texts(
    texts: DataFrame, voters: LabellingFunctions
) -> LabelModel:
    doc_votes = map_texts(
        texts, lambda batch: {"votes": voters.vote(batch)}, "votes long"
    )
    patterns = (
        doc_votes.groupBy("votes", "label")
        .agg(F.round(F.sum("weight"), 6).alias("count"))
        .toArrow()
    )
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = bit_matrix(patterns["votes"].to_numpy(), len(voters.names))
    counts = patterns["count"].to_numpy()
    return fit_label_model(
        votes, counts, patterns["label"].cast(pa.float64()).to_numpy(), voters.n_primary
    )


def _predict_soft_labels(
    voters: LabellingFunctions, label_model: LabelModel, texts: pa.Array
) -> Columns:
    return {
        "text": texts,
        "posterior": label_model.posterior(
            bit_matrix(voters.vote(texts), len(voters.names))
        ),
    }


def _extract_features(cues: tuple[str, ...], texts: pa.Array) -> Columns:
    """Return each text's sparse features as `columns` and `values`, so cost scales only with the cues it contains."""
    words = TokenizedTexts.normalised(texts)
    cue_indices = first_cue_indices(words.vocabulary, cues)[words.ids]
    pairs, counts = np.unique(
        (words.owners << 32 | cue_indices)[cue_indices < len(cues)], return_counts=True
    )
    n_hits = words.total(cue_indices < len(cues))
    # Incidental cue matches are more likely in long texts. Length alone is not evidence of toxicity.
    log_length = (n_hits > 0) * np.log(np.maximum(words.counts, 1) / 200)
    shared_features = np.column_stack(
        [
            np.ones(len(texts)),
            log_length,
            n_hits >= 1,
            n_hits >= 2,
            n_hits >= 3,
            np.log1p(n_hits),
        ]
    )
    rows, columns = np.nonzero(shared_features)
    values = np.append(shared_features[rows, columns], np.log1p(counts))
    rows = np.append(rows, pairs >> 32)
    columns = np.append(columns, _SHARED_FEATURES + (pairs & 0xFFFFFFFF))
    order = np.argsort(rows, kind="stable")
    bounds = bounds_from_lengths(np.bincount(rows))
    return {
        "columns": to_list_array(columns[order], bounds),
        "values": to_list_array(values[order], bounds),
    }


def _to_sparse_matrix(
    columns: pa.ListArray, values: pa.ListArray, width: int
) -> SparseMatrix:
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    return SparseMatrix(
        *(array.to_numpy() for array in coo_arrays), (len(columns), width)
    )


def _fit_classifier(
    examples: DataFrame, cues: tuple[str, ...], max_examples: int
) -> np.ndarray:
    """Fit a logistic regression on examples aggregated by feature vector, so all texts without cues share one row."""
    n_features = _SHARED_FEATURES + len(cues)
    featurized = map_texts(
        examples,
        partial(_extract_features, cues),
        "columns array<long>, values array<double>",
    )
    grouped = featurized.groupBy("columns", "values")
    total_weight = F.sum("weight")
    toxic_weight = F.sum(col("weight") * col("target"))
    aggregated = grouped.agg(
        total_weight.alias("n"),
        (toxic_weight / total_weight).alias("target"),
        F.min("draw").alias("draw"),
    )
    table = aggregated.orderBy("draw").limit(max_examples).toArrow()
    features = _to_sparse_matrix(
        table["columns"].combine_chunks(), table["values"].combine_chunks(), n_features
    )
    prior_precision = np.where(
        np.arange(n_features) < _SHARED_FEATURES, _SHARED_PRECISION, _CUE_PRECISION
    )
    return fit_logistic(
        features,
        table["target"].to_numpy(),
        table["n"].to_numpy(),
        np.zeros(n_features),
        prior_precision,
    )
