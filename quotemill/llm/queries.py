"""Named queries that run the corpus operators on a directory of tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from quotemill.llm.credentials import scan_secrets
from quotemill.llm.decontamination import detect_contamination
from quotemill.llm.html import extract_main_text, fit_block_classifier
from quotemill.llm.language_model import score_documents, train_language_model
from quotemill.llm.near_duplicates import near_duplicate_groups
from quotemill.llm.packing import pack_documents
from quotemill.llm.quality import calibrate, quality_verdicts
from quotemill.llm.tables import read_table, read_texts
from quotemill.llm.token_counts import count_tokens
from quotemill.llm.toxicity import score_toxicity, train_toxicity_model
from quotemill.llm.warc import read_archives, resolve_revisits, write_archives
from quotemill.sources.scratch import materialize, scratch_space

TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.7
BASE_SECRET_KINDS = ("assign", "access", "hex")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the token limit."""
    counts = count_tokens(read_texts(spark, data_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark passages, allowing for word substitutions, and report the matching spans."""
    contamination = detect_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.withColumn(
        "overlaps", _format_structs(col("overlaps"), "item_id", "start", "end")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicate_groups(read_texts(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log probabilities under a trigram model trained on 6/7 of the documents, plus a unigram baseline."""
    docs = read_texts(spark, data_dir)
    held_out = _in_fold(2, of=7)
    with scratch_space(spark, "language-model") as scratch_dir:
        model = train_language_model(docs.filter(~held_out), str(scratch_dir))
        scores = materialize(score_documents(docs, model))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
        "perplexity",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using thresholds calibrated per language."""
    docs = read_texts(spark, data_dir)
    verdicts = quality_verdicts(
        docs, calibrate(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "failed_rule")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC files, returning payload metadata and the original page ID for revisits."""
    page_cols = ["page_id", "payload_bytes", "payload_digest"]
    with scratch_space(spark, "archives") as scratch_dir:
        write_archives(read_texts(spark, data_dir, "pages"), str(scratch_dir))
        records = materialize(
            read_archives(spark, str(scratch_dir)).select(
                *page_cols, "record_type", "record_id", "refers_to"
            )
        )
    return resolve_revisits(records, page_cols).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of detected secrets per document, with counts and a digest for the three base kinds."""
    findings = col("findings")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings, lambda finding: finding["kind"].isin(*kinds))

    return scan_secrets(read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(
            _format_structs(filter_by_kind(*BASE_SECRET_KINDS), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_structs(findings, "kind", "start", "end").alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_texts(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token IDs."""
    pieces = pack_documents(read_texts(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one third of the labels from training."""
    docs = read_texts(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC-32 of `doc_id` as a string. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between `fields` and commas between structs."""
    return array_join(
        transform(
            structs, lambda item: concat_ws(":", *(item[name] for name in fields))
        ),
        ",",
    )
