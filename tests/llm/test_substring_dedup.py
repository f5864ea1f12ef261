import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.recompression import compute_anchors, context_margin, recompress
from holdfast.llm.substring_dedup import (
    remove_duplicate_spans,
    deduplicate_substrings,
    find_duplicate_spans,
)
from holdfast.llm.words import RangeHasher, mix64
from tests.llm.corpus import texts_by_id, documents, edge_case_rows, prose, split
from tests.support import assert_rows, physical_plan

# Repeating short patterns from a three-word vocabulary produces many runs at every recompression level.
repeats = st.tuples(
    st.lists(st.integers(1, 3), min_size=1, max_size=4), st.integers(1, 12)
)
periodic_sequences = st.lists(repeats, max_size=12).map(
    lambda runs: [word for pattern, count in runs for word in pattern * count]
)


def hash_words(words):
    return mix64(np.array(words, np.uint64))


def brute_force_substring_dedup(rows, window):
    seen_ngrams = set()
    for doc_id, text in texts_by_id(rows).items():
        words = split(text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        seen_ngrams.update(ngrams)
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, rows, window):
    actual = (
        remove_duplicate_spans(documents(spark, rows), window)
        .drop("document")
        .collect()
    )
    actual = sorted(
        (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in actual
    )
    assert actual == list(brute_force_substring_dedup(rows, window))


@settings(max_examples=300, deadline=None)
@given(
    periodic_sequences,
    periodic_sequences,
    periodic_sequences,
    st.sampled_from([1, 7, 12, 30, 50]),
)
def test_equal_windows_have_equal_anchors_in_any_context(
    prefix, passage, suffix, window
):
    passage = passage + [1, 2] * window
    standalone = hash_words(passage)
    embedded = hash_words(prefix + passage + suffix)
    expected = compute_anchors(standalone, RangeHasher(standalone), window)
    assert (
        compute_anchors(embedded, RangeHasher(embedded), window)[len(prefix) :][
            : len(expected)
        ]
        == expected
    ).all()


def test_interior_symbols_are_context_independent_and_anchors_are_sparse():
    words = np.random.default_rng(0).integers(1, 50, 5_000)

    def get_interior_symbols(offset):
        symbols, starts = recompress(hash_words(words[offset:]), 3)
        return symbols[starts + offset >= 100 + context_margin(3)].tolist()

    assert (
        get_interior_symbols(0) == get_interior_symbols(99) == get_interior_symbols(100)
        and len(get_interior_symbols(0)) < len(words) / 2
    )
    assert (
        len(set(compute_anchors(hash_words(words), RangeHasher(hash_words(words)), 50)))
        < len(words) / 8
    )


@pytest.mark.parametrize("window", [3, 50])
def test_span_removal_matches_brute_force(spark, as_if_large, window):
    rng = random.Random(window)
    sources = [
        prose(1, 300).split(),
        prose(2, 300, vocabulary=2).split(),
        ["same"] * 300,
        ["a", "b", "c"] * 100,
    ]

    def sample_excerpt():
        start = rng.randrange(150)
        return " ".join(
            rng.choice(sources)[start : start + rng.choice([10, 49, 50, 51, 120])]
        )

    texts = [
        f"{sample_excerpt()} {prose(seed, seed % 5)}\n{sample_excerpt()}"
        for seed in range(100, 220)
    ]
    texts += [texts[0]] * 40 + [f"{prose(3, 60)} {prose(3, 60)}"]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), window)


def test_substring_dedup_handles_edge_case_rows(spark):
    assert_matches_brute_force(
        spark, [*edge_case_rows(), (200, f"new {prose('long', 50_000)}")], 50
    )
    assert find_duplicate_spans(documents(spark, [])).count() == 0


def test_preserves_whitespace_in_retained_text_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ta b\nc  y\n\nz "),
        (3, "q\n\na b c\n"),
        (4, "a  b c"),
        (5, None),
        (6, "A b c"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = deduplicate_substrings(docs_df, window=3)
    assert (
        deduped_df.columns == docs_df.columns
        and physical_plan(deduped_df).count("ArrowEvalPython") == 1
    )
    expected = [(1, "a b c"), (2, " x\ty\n\nz "), (3, "q"), (5, None), (6, "A b c")]
    assert_rows(
        deduped_df.select("doc_id", "text", "spans"),
        [(*row, "extra") for row in expected],
    )
