import hashlib
import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pytest

from holdfast.llm import jobs
from tests.llm.corpus import reference_encoder
from tests.llm.test_packing import validate_and_count_sequences
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_duckdb_query,
    arrow_to_tuples,
)


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        arrow_to_tuples(
            run_duckdb_query(
                tables, "SELECT doc_id, text FROM documents ORDER BY doc_id"
            )
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "near_duplicate_classes", "repeated_passages"]
)
def test_jobs_match_reference_sql(spark, tables, name):
    assert_matches_sql(
        getattr(jobs, name)(spark, tables), tables, jobs.load_expected_sql(name)
    )


def test_bpe_round_trip_preserves_all_documents(spark, tables, texts):
    encoded_docs = map(reference_encoder("byte_bpe_50k.json"), texts.values())
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in zip(texts, encoded_docs)
    ]
    assert_rows(jobs.bpe_round_trip(spark, tables), expected)


def test_extracts_full_article_from_each_page(spark, tables):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:h1|p|b|br)>",
            page.partition("<article>")[2].partition("</article>")[0],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = arrow_to_tuples(
        run_duckdb_query(tables, "SELECT page_id, url, html FROM pages")
    )
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows(jobs.page_articles(spark, tables), expected)


def test_token_files_store_all_documents_in_under_16_bits_per_token(
    spark, tables, texts, tmp_path
):
    encoded_docs = [
        [*ids, 1] for ids in map(reference_encoder("word_bpe_49k.json"), texts.values())
    ]
    expected = zip(
        texts,
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        map(crc32, encoded_docs),
    )
    assert_rows(
        jobs.token_file_round_trip(spark, tables, output_dir=str(tmp_path)), expected
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("*.tokens")) < 2 * sum(
        map(len, encoded_docs)
    )


def test_packing_places_all_tokens_with_low_padding_overhead(spark, tables, texts):
    encoded_docs = {
        doc_id: [*ids, 2]
        for doc_id, ids in zip(
            texts, map(reference_encoder("byte_bpe_50k.json"), texts.values())
        )
    }
    pieces = jobs.packed_sequences(spark, tables).collect()
    total_tokens = sum(map(len, encoded_docs.values()))
    assert sum(row.length for row in pieces) == total_tokens
    assert all(
        row.ids_crc32
        == crc32(encoded_docs[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert validate_and_count_sequences(pieces, 1_024) <= 1.02 * total_tokens / 1_024
