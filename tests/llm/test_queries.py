"""Tests for the built-in queries and the corpus pipeline on sample, edge-case and empty tables."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from millrace.llm import queries, queries_sql
from millrace.llm.cluster import checkpoint
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, rows, run_sql

QUERY_PLANS = [
    queries.language_predictions,
    queries.quality_scores,
    queries.near_duplicate_clusters,
    queries.texts_without_repeats,
    queries.sampled_segmentations,
    queries.most_similar_documents,
    queries.language_model_scores,
    queries.token_file_contents,
    queries.packed_pieces,
    corpus_pipeline.run,
]
COSTLY_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


@pytest.fixture
def tables(data_root, tokenizer_dir):
    return data_root / "sf0.01"


@pytest.mark.parametrize(
    ("run", "statement"),
    [
        (queries.near_duplicate_clusters, queries_sql.NEAR_DUPLICATE_CLUSTERS),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
        (queries.most_similar_documents, queries_sql.MOST_SIMILAR_DOCUMENTS),
    ],
    ids=["clusters", "unigram scores", "search"],
)
def test_result_matches_sql(spark, tables, run, statement, written_plans):
    expected = run_sql(statement, tables)
    result = run(spark, str(tables))
    assert_same_rows(result.select(expected.column_names), expected)
    assert (
        COSTLY_OPERATORS.findall("".join([*written_plans, physical_plan(result)])) == []
    )


@pytest.mark.parametrize(
    ("run", "table", "is_right"),
    [
        (queries.language_predictions, "documents", "lang_pred = lang"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, tables, tmp_path, run, table, is_right
):
    result = checkpoint(run(spark, str(tables)))
    held_out = result.filter("held_out").join(
        queries.read_table(spark, tables, table), "doc_id"
    )
    assert held_out.filter(is_right).count() >= 0.97 * held_out.count() > 100

    for name, label_col, wrong_label in ("documents", "lang", "xx"), (
        "labels",
        "quality",
        0,
    ):
        corrupted_label = when(queries.in_fold(1, 3), wrong_label).otherwise(
            col(label_col)
        )
        relabelled = queries.read_table(spark, tables, name).withColumn(
            label_col, corrupted_label
        )
        relabelled.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(run(spark, str(tmp_path)), result.toArrow())


@pytest.mark.parametrize("run", QUERY_PLANS)
def test_empty_tables_give_empty_results(spark, tables, tmp_path, run):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_schema(tables / name).empty_table(), tmp_path / name)
    assert rows(run(spark, str(tmp_path))) == []


def test_each_stage_processes_previous_stage_output(spark, tables):
    source_docs = queries.read_table(spark, tables)
    high_quality_docs = source_docs.join(
        queries.read_table(spark, tables, "labels").filter("quality = 1"), "doc_id"
    )
    long_docs = high_quality_docs.filter("lang = 'en' AND n_chars > 2000").orderBy(
        "doc_id"
    )
    # Reversing the word order gives new texts of the same quality, used to build the cases below.
    words_a, words_b = (row.text.split()[::-1] for row in long_docs.take(9)[::8])
    synthetic_texts = {
        -6: " ".join(words_a),
        -5: "1234 5678 ...",
        -4: "!! ".join(words_b).upper(),
        -3: " ".join(["Changed", *words_a[1:]]),
        -2: " ".join([*words_b[:100], *words_a[20:80], *words_b[100:]]),
    }
    edge_case_rows = [
        (10**6 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None, " ".join(words_b))]
    extra_docs = documents(spark, [*synthetic_texts.items(), *edge_case_rows])
    docs, retained_ids = (
        with_conflicting_columns(
            source_docs.unionByName(extra_docs, allowMissingColumns=True)
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, checkpoint(stage(spark, docs, str(tables)))
        assert docs.dtypes == stage_input.dtypes
        retained_ids.append(
            [doc_id for (doc_id,) in rows(docs.filter("doc_id < 0"), "doc_id")]
        )
    assert retained_ids == [[-6, -4, -3, -2], [-6, -3, -2], [-6, -2], [-6, -2]]
    expected_text = " ".join(words_b)
    assert rows(docs.filter("doc_id = -2"), "text", "n_chars") == [
        (expected_text, len(expected_text))
    ]
    assert docs.count() > 0.7 * source_docs.count()

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tables))
    assert rows(pieces.select("doc_id").distinct()) == rows(docs, "doc_id")
