import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.llm.fingerprints import (
    fingerprint_terms,
    fingerprint_texts,
    fingerprint_similarity,
)
from holdfast.workspace import small_table
from tests.llm.corpus import documents, edge_case_rows, prose, split
from tests.support import physical_plan

SAMPLE_SIZE = 8_192


def generalised_jaccard(first, second):
    first, second = Counter(first), Counter(second)
    return (first & second).total() / (first | second).total()


def assert_collision_rates(spark, fingerprints, weights):
    """Assert that collision rates with the first fingerprint match generalised Jaccard within four standard errors."""
    pairs = [(fingerprints[0], fingerprints[i]) for i in range(len(weights))]
    rates = (
        small_table(spark, pairs, "a string, b string")
        .select(fingerprint_similarity(F.col("a"), F.col("b")))
        .collect()
    )
    for (rate,), other_weights in zip(rates, weights):
        expected = generalised_jaccard(weights[0], other_weights)
        assert rate == pytest.approx(
            expected, abs=4 * math.sqrt(expected * (1 - expected) / SAMPLE_SIZE) + 0.001
        )


def test_text_collision_rate_matches_generalised_jaccard_of_word_counts(spark):
    base = prose(1, 400, vocabulary=150)
    texts = [
        base,
        f"{base} {base}",
        base[:900],
        f"{base[:1200]} {prose(2, 100)}",
        f"{base} {'w1 ' * 400}",
        "other",
    ]
    fingerprints = dict(
        fingerprint_texts(
            documents(spark, enumerate(texts)), samples=SAMPLE_SIZE
        ).collect()
    )
    assert_collision_rates(spark, fingerprints, list(map(split, texts)))


@pytest.mark.parametrize("terms", [2, 40])
def test_term_collision_rate_matches_generalised_jaccard_of_float_weights(spark, terms):
    rng = random.Random(terms)
    base = {f"term{i}": rng.lognormvariate(0, 2) for i in range(terms)}
    weights = [base, {term: weight / 10 for term, weight in base.items()}]
    weights += [
        {term: weight * rng.uniform(0.2, 2) for term, weight in base.items()}
        for _ in range(3)
    ]
    rows = [
        (key, term, weight)
        for key, term_weights in enumerate(weights)
        for term, weight in term_weights.items()
    ]
    rows += [(0, "absent", weight) for weight in (0.0, -1.0, math.nan, math.inf, None)]
    terms_df = small_table(spark, rows, "block long, term string, weight double")
    assert_collision_rates(
        spark,
        dict(fingerprint_terms(terms_df, ["block"], SAMPLE_SIZE).collect()),
        weights,
    )


def test_fingerprinting_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (200, "twice"), (201, "more lesser")]
    fingerprints = dict(fingerprint_texts(documents(spark, rows)).collect())
    assert set(fingerprints) == {doc_id for doc_id, _ in rows} and set(
        map(len, fingerprints.values())
    ) == {256}
    assert fingerprints[-2] == fingerprints[-1] == fingerprints[0] != fingerprints[1]
    assert (
        fingerprints[100] == fingerprints[200]
        and fingerprints[101] == fingerprints[201]
    )
    assert fingerprint_texts(documents(spark, [])).count() == 0


def test_plan_has_no_python_udfs_and_tokenizes_once(spark, tiny_tables):
    plan = physical_plan(
        fingerprint_texts(spark.read.parquet(f"{tiny_tables}/documents.parquet"))
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("regexp_extract_all") == 1
