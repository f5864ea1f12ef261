"""Test that task counts for expensive steps scale with input size, regardless of the shuffle partition count."""

from holdfast.llm.documents import MAX_PARTITION_BYTES_KEY, estimate_num_partitions
from holdfast.llm.html_extraction import extract_main_text
from holdfast.llm.packing import pack
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.workspace import small_table
from tests.llm.corpus import documents, prose
from tests.support import assert_rows, session_settings


def test_partition_count_is_max_of_cluster_and_size_based_estimates(spark):
    empty_df = spark.range(0)
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "1m"}):
        assert (
            estimate_num_partitions(empty_df, 1 << 20)
            == estimate_num_partitions(empty_df)
            >= spark.sparkContext.defaultParallelism
        )
        assert estimate_num_partitions(empty_df, (1 << 30) + 1) == 1_025


def test_html_extraction_partitions_scale_with_input_bytes(spark):
    texts = [prose(seed, 200) for seed in range(30)]
    rows = [
        (page_id, f"//host{page_id}.example/", f"<p>{text}</p>")
        for page_id, text in enumerate(texts)
    ]
    pages_df = small_table(spark, rows, "page_id long, url string, html string")
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "2k"}):
        result_df = extract_main_text(pages_df)
    assert result_df.rdd.getNumPartitions() >= sum(map(len, texts)) / 2_048
    assert_rows(result_df.select("page_id", "text"), list(enumerate(texts)))


def test_token_file_read_partitions_scale_with_decoded_size(spark, tokenizer, tmp_path):
    write_token_files(
        documents(spark, [(1, prose(1, 3_000))]),
        tokenizer,
        end_id=1,
        path=str(tmp_path),
    )
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "2k"}):
        result_df = read_token_files(spark, str(tmp_path))
    assert result_df.rdd.getNumPartitions() >= len(result_df.first().ids) / 2_048 > 8


def test_packing_is_independent_of_task_count(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "id * 37 % 90 + 1 AS length"
    )
    expected = pack(pieces_df, 100, pieces_per_partition=50).collect()
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "2k"}):
        assert_rows(pack(pieces_df, 100, pieces_per_partition=50), expected)
