"""Jobs that run the operators on full tables with production settings.

Each job takes a SparkSession and a directory of Parquet tables, and returns a row per document,
page, query or piece, with digests in place of large texts and token id arrays. Jobs that tokenize load
their vocabulary from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.byte_bpe import ByteBpe
from holdfast.llm.documents import (
    repartition_if_single_file,
    texts,
    sanitize_text,
    split_words,
)
from holdfast.llm.html_extraction import extract_main_text
from holdfast.llm.near_dedup import find_near_duplicates
from holdfast.llm.packing import assemble_sequences, tokenize_and_split, pack
from holdfast.llm.quality import QualityModel
from holdfast.llm.substring_dedup import remove_duplicate_spans
from holdfast.llm.threshold_search import quantize, top_inner_products
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.tokenizing import Tokenizer
from holdfast.workspace import materialize, new_folder

QUALITY_THRESHOLD = 0.7
SEQUENCE_LENGTH = 1_024


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def load_expected_sql(job_name: str) -> str:
    """Load the DuckDB query for a job's expected result. It reads from views named after the input tables."""
    return (
        files(__package__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    bpe = ByteBpe.from_file(vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return bpe.round_trip(read(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, holding out a quarter of the labels to evaluate the classifier."""
    documents = read(spark, data_dir, "documents")
    score = fit_quality_model(documents, read(spark, data_dir, "labels")).score()
    scored = repartition_if_single_file(texts(documents)).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words that appear in an earlier document, and summarize the remaining text."""
    kept_sha256 = F.sha2(F.array_join(split_words(sanitize_text()), " "), 256).alias(
        "kept_sha256"
    )
    return remove_duplicate_spans(texts(read(spark, data_dir, "documents"))).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents to Huffman-coded token files, then read them back and return a row per document."""
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json", tokenizer_dir))
    output_dir = output_dir or new_folder(spark, "tokens")
    write_token_files(
        read(spark, data_dir, "documents"), tokenizer, end_id=1, path=output_dir
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return build_packing_plan(read(spark, data_dir, "documents"), tokenizer_dir)


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier, excluding the held-out labels."""
    return QualityModel.fit(documents, labels.filter(~_is_held_out()))


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a row per document piece with its token id checksum, assigned sequence and offset."""
    pieces = _pieces(documents, tokenizer_dir)
    pieces = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    placements = pack(pieces, SEQUENCE_LENGTH).select(
        "doc_id", "piece", "sequence_id", "offset"
    )
    return pieces.join(placements, ["doc_id", "piece"])


def build_training_sequences(
    documents: DataFrame, plan: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble each sequence's token ids using the documents' plan from ``build_packing_plan``."""
    return assemble_sequences(_pieces(documents, tokenizer_dir), plan)


def _pieces(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    return tokenize_and_split(documents, tokenizer, end_id=2, capacity=SEQUENCE_LENGTH)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
