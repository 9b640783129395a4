"""Tests for the named queries and the pipeline on sample, edge-case and empty tables. All credentials are fake."""

import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from quotemill.llm import queries
from quotemill.llm.definitions import statement
from quotemill.llm.tables import read_table
from quotemill.operators import joins
from quotemill.session import temporary_settings
from tests.llm.corpus import (
    SCHEMAS,
    collect_sorted_by_id,
    make_edge_case_texts,
    prose,
    table,
    with_conflicting_columns,
    write_tables,
)

PAGE_QUERIES = [queries.archive_round_trip, queries.main_texts]
DOCUMENT_QUERIES = [
    queries.token_counts,
    queries.benchmark_contamination,
    queries.near_duplicates,
    queries.language_model_scores,
    queries.quality_rules,
    queries.secret_findings,
    queries.packed_pieces,
    queries.toxicity_scores,
]
LEAKED_BENCHMARK_TEXT = prose("benchmark", 30)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    secret_text = f"{prose('secret')} password=made-up-value"
    rows = [
        *enumerate(make_edge_case_texts()),
        (20, secret_text),
        (20, secret_text),
        (20, prose(1)),
        (None, prose(2)),
        (None, None),
    ]
    rows += [(2**63 - 1, f"{prose(3)} {LEAKED_BENCHMARK_TEXT}"), (-(2**63), prose(4))]
    return {
        "documents": rows,
        "pages": [(page_id, None, text) for page_id, text in rows],
        "labels": [
            (None, 1, 1),
            (3, None, None),
            (4, 1, 0),
            (4, 0, 1),
            (20, 1, 0),
            (20, 1, 0),
            (5, 7, 1),
            (99, 0, 1),
        ],
        "benchmark": [
            (None, LEAKED_BENCHMARK_TEXT),
            (1, None),
            (1, ""),
            (2, LEAKED_BENCHMARK_TEXT),
        ],
    }


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_tables().items():
        with_conflicting_columns(table(spark, name, rows)).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.near_duplicates, "near_duplicates"),
        (queries.language_model_scores, "unigram_scores"),
        (queries.quality_rules, "quality_counts"),
        (queries.archive_round_trip, "archived_payloads"),
        (queries.secret_findings, "secret_counts"),
    ],
)
def test_query_matches_reference_sql(spark, larger_dir, query, name):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for view in SCHEMAS:
        connection.execute(f"CREATE VIEW {view} AS FROM '{larger_dir}/{view}.parquet'")
    expected = sorted(connection.execute(statement(name)).fetchall())
    actual = collect_sorted_by_id(
        query(spark, larger_dir), *(column[0] for column in connection.description)
    )
    assert actual == [
        tuple(pytest.approx(x, rel=1e-10) if type(x) is float else x for x in row)
        for row in expected
    ]


@pytest.mark.parametrize("query", DOCUMENT_QUERIES + PAGE_QUERIES)
def test_query_returns_one_row_per_input_row_on_edge_case_and_empty_tables(
    spark, odd_dir, tmp_path, query
):
    result_df = query(spark, odd_dir)
    rows = (
        result_df.filter("start = 0") if query is queries.packed_pieces else result_df
    ).collect()
    assert Counter(row[0] for row in rows) == Counter(
        row[0] for row in make_edge_case_tables()["documents"]
    )
    assert not any(str(value).startswith("my ") for row in rows for value in row)

    empty_df = query(spark, write_tables(tmp_path))
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])


def test_toxicity_f1_on_held_out_documents_exceeds_threshold(spark, larger_dir):
    scores_df = queries.toxicity_scores(spark, larger_dir).filter("held_out")
    labels_df = read_table(spark, larger_dir, "labels")
    confusion_matrix = Counter(
        scores_df.join(labels_df, "doc_id").select("toxic", "predicted").collect()
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.75
    )


def test_stages_preserve_schema_and_valid_edge_case_rows(spark, odd_dir):
    docs_df = read_table(spark, odd_dir, "documents")
    row_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, odd_dir)
        assert result_df.dtypes == docs_df.dtypes
        row_counts[name] = result_df.filter(
            "key = 'my key' AND row = 'my row' AND `dotted.name` = 'my dotted.name'"
        ).count()
    assert row_counts == {
        "quality_rules": 8,
        "near_duplicates": 17,
        "decontamination": 18,
        "secret_scans": 19,
    }


def test_pipeline_applies_all_stages_and_reuses_outputs_on_rerun(
    spark, tmp_path, token_ids
):
    clean_text = prose("clean", 200)
    other_text = prose("other")
    texts = [
        clean_text,
        "too short",
        f"{clean_text} extra",
        f"{prose('leaky')} {LEAKED_BENCHMARK_TEXT}",
        f"{other_text} token=made-up-value",
    ]
    data_dir = write_tables(
        tmp_path,
        documents=list(enumerate(texts)),
        benchmark=[(1, LEAKED_BENCHMARK_TEXT)],
    )
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages")).filter(
        "start = 0"
    )
    expected = [
        (0, len(token_ids(clean_text)) + 1),
        (4, len(token_ids(f"{other_text} [REDACTED]")) + 1),
    ]
    assert collect_sorted_by_id(packed_df, "doc_id", "doc_tokens") == expected

    output_paths = sorted((tmp_path / "stages").rglob("*"))
    corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))
    assert sorted((tmp_path / "stages").rglob("*")) == output_paths


def test_reruns_interrupted_stage_without_deleting_partial_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    data_dir = write_tables(tmp_path, documents=[(1, prose(1))])
    partial_file = tmp_path / "stages" / "packing" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("A made-up half of a file")
    for _ in range(2):
        assert collect_sorted_by_id(
            corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages")), "doc_id"
        ) == [1]
    assert sorted(stage_dir.name for stage_dir in (tmp_path / "stages").iterdir()) == [
        "packing",
        "packing-2",
    ]
    assert partial_file.exists()


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.archive_round_trip, queries.toxicity_scores]
)
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, sample_dir, monkeypatch, job
):
    def collect_results() -> list[tuple]:
        return sorted(map(tuple, job(spark, sample_dir).collect()))

    expected = [
        tuple(pytest.approx(x, rel=1e-9) if type(x) is float else x for x in row)
        for row in collect_results()
    ]
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert expected and collect_results() == expected


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
