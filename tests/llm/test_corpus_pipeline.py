"""The stages from documents to tokens. The password here is made up for the tests."""

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from cupel.frames import materialize
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = random_text(99, 30)
ROWS = [
    *((n, random_text(n, 200)) for n in range(12)),
    (0, random_text(0, 200)),
    (20, None),
    (21, ""),
    (22, "αβγ δεζ ηθι " * 50),
    (30, random_text(1, 200).upper()),
    (40, f"{random_text(40, 100)} {BENCHMARK_ITEM}"),
    (50, f"{random_text(50, 20_000)} password=not-a-real-one"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    conflicting_columns = {
        name: lit("mine")
        for name in ("rejected", "contaminated", "secrets", "redacted")
    }
    metadata_columns = {
        "lang": when(col("doc_id") < 12, "xx"),
        "n_chars": length("text"),
    }
    docs = make_documents(spark, ROWS).withColumns(
        metadata_columns | conflicting_columns
    )
    with_conflicting_columns(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    make_documents(spark, [BENCHMARK_ITEM]).toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    docs = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    extra_ids_by_stage = [[0, 30, 40, 50], [40, 50], [50], [50]]
    for (_, stage), extra_ids in zip(
        corpus_pipeline.STAGES, extra_ids_by_stage, strict=False
    ):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == source_df.dtypes
        assert [row.doc_id for row in collect_sorted_by_id(docs)] == sorted(
            [*range(12), *extra_ids]
        )
    *clean_rows, redacted_row = collect_sorted_by_id(docs)
    assert clean_rows == collect_sorted_by_id(
        source_df.filter("doc_id < 12").distinct()
    )
    assert redacted_row.text.endswith(" [SECRET]") and redacted_row.n_chars == len(
        redacted_row.text
    )


def test_run_outputs_tokens_that_round_trip(spark, data_dir):
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, data_dir))
    assert [row.doc_id for row in rows] == [*range(12), 50]
    assert all(
        row.round_trip and len(row.token_ids) == 4 * row.n_tokens > 0 for row in rows
    )


@pytest.mark.parametrize(("position", "rows_left"), list(enumerate([0, 1, 3, 3, 3])))
def test_each_stage_handles_null_rows_and_empty_tables(
    spark, data_dir, position, rows_left
):
    _, stage = corpus_pipeline.STAGES[position]
    blank_df = make_documents(spark, [(1, None), (2, ""), (None, None)])
    blank_df = blank_df.withColumn("lang", lit(None).cast("string"))
    assert len(stage(spark, blank_df, data_dir).collect()) == rows_left
    assert stage(spark, blank_df.limit(0), data_dir).collect() == []
