import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdfast.llm import jobs
from holdfast.llm.runtime import ship_library
from holdfast.workspace import materialize
from tests.llm.corpus import documents, reference_encoder, edge_case_rows
from tests.support import (
    leaving_no_intermediates,
    physical_plan,
    run_duckdb_query,
    arrow_to_tuples,
)


def stage_results(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, data_dir))
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results


def test_each_stage_changes_only_targeted_documents(spark, tables):
    high_quality_query = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND n_chars > 3000 ORDER BY doc_id"
    first, second, third = (
        text
        for (text,) in arrow_to_tuples(run_duckdb_query(tables, high_quality_query))[:3]
    )
    # Synthetic cases: exact and near duplicates, a duplicated passage and corrupted text.
    passage = " ".join(first.split()[100:170])
    texts = [
        first,
        second,
        first,
        f"{second} more",
        f"{third} {passage}",
        third.replace(" ", "%%% "),
    ]
    docs_df = documents(spark, enumerate(texts)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    filtered_df, near_deduped_df, substring_deduped_df, packed_df = stage_results(
        spark, docs_df, tables
    )

    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1, 2, 3, 4]
    assert sorted(row.doc_id for row in near_deduped_df.collect()) == [0, 1, 4]
    expected_texts = {0: first, 1: second, 4: third}
    assert sorted(
        substring_deduped_df.select("doc_id", "text", "n_chars").collect()
    ) == [(*row, len(row[1])) for row in expected_texts.items()]
    encode = reference_encoder("byte_bpe_50k.json")
    token_counts = dict(packed_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(encode(text)) + 1 for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tiny_tables, name, stage):
    output_ids = [
        row.doc_id
        for row in stage(
            spark, documents(spark, edge_case_rows()), tiny_tables
        ).collect()
    ]
    input_ids = {doc_id for doc_id, _ in edge_case_rows()}
    if name == "quality_classifier":
        assert set(output_ids) <= input_ids
    else:
        assert (
            set(output_ids) == input_ids - {None}
            and output_ids.count(100) == output_ids.count(101) == 1
        )


def test_single_file_table_is_repartitioned_before_scoring(spark, tiny_tables):
    docs_df = jobs.read(spark, tiny_tables, "documents")
    plan = physical_plan(
        corpus_pipeline.keep_good_documents(spark, docs_df, tiny_tables)
    )
    assert plan.count("ArrowEvalPython") == 1 and plan.index(
        "ArrowEvalPython"
    ) < plan.index("Exchange")


def test_each_stage_handles_empty_input(spark, tiny_tables):
    assert [
        result.count()
        for result in stage_results(spark, documents(spark, []), tiny_tables)
    ] == [0] * 4


def test_pipeline_writes_sequences_with_all_tokens_of_retained_documents(
    spark, tiny_tables, tmp_path
):
    corpus_pipeline.main([tiny_tables, str(tmp_path)])
    retained_docs, sequences = (
        spark.read.parquet(str(tmp_path / name)).collect()
        for name in ("substring_dedup", "sequences")
    )
    assert (
        0.6
        < len(retained_docs) / jobs.read(spark, tiny_tables, "documents").count()
        < 0.9
    )
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        row.doc_id for row in retained_docs
    }
    encode = reference_encoder("byte_bpe_50k.json")
    assert sum(len(row.ids) // 4 for row in sequences) == sum(
        len(encode(row.text)) + 1 for row in retained_docs
    )


def test_pipeline_cleans_up_intermediates_and_keeps_stage_outputs(
    spark, tiny_tables, tmp_path
):
    ship_library(spark)
    with leaving_no_intermediates(spark):
        placements_df = corpus_pipeline.run(spark, tiny_tables, str(tmp_path))
    assert (
        placements_df.count()
        and {path.name for path in tmp_path.iterdir()}
        == dict(corpus_pipeline.STAGES).keys()
    )
