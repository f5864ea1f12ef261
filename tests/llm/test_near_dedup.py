import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import lsh_forest, near_dedup
from holdfast.llm.components import connected_components
from holdfast.llm.documents import texts
from holdfast.llm.minhash import MinHashSettings, compute_sketches
from holdfast.llm.near_dedup import find_near_duplicates
from holdfast.workspace import ScratchSpace, small_table
from tests.llm.corpus import texts_by_id, documents, edge_case_rows, prose, split
from tests.support import assert_rows


def reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(rows):
    shingles = {}
    for doc_id, text in texts_by_id(rows).items():
        words = split(text.encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 7 * len(shingles[a] & shingles[b])
        >= 3 * (len(shingles[a]) + len(shingles[b]))
    ]
    return [
        (doc_id, len(shingles[doc_id]), canonical_id, doc_id == canonical_id)
        for doc_id, canonical_id in reachable(shingles, edges).items()
    ]


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def borderline_corpus():
    """Build a corpus with star and chain clusters, texts sharing a passage, and pairs at and just below the threshold."""
    star = [
        apply_random_edits(prose("star", 120), seed % 6, seed) for seed in range(150)
    ]
    chain = [
        " ".join(prose("chain", 500).split()[start : start + 104])
        for start in range(0, 390, 13)
    ]
    overlapping = [
        f"{prose('passage', 80)} {prose(seed, 8 + seed)}" for seed in range(40)
    ]
    pairs = [
        " ".join(prose(f"pair{seed}", 104).split()[:n])
        for seed in range(30)
        for n in (104, 79 - seed % 2)
    ]
    corpus = star + chain + overlapping + pairs
    random.Random(0).shuffle(corpus)
    return list(enumerate(corpus))


def test_components_match_brute_force_near_threshold(spark):
    rows = borderline_corpus()
    assert_rows(
        find_near_duplicates(documents(spark, rows)), brute_force_near_dedup(rows)
    )


def test_small_tiles_recover_edges_missing_from_lsh_candidates(
    spark, as_if_large, monkeypatch
):
    original_candidates = lsh_forest.candidates
    monkeypatch.setattr(
        lsh_forest,
        "candidates",
        lambda *args: original_candidates(*args).filter("a % 2 = 0"),
    )
    rows = borderline_corpus()
    assert_rows(
        find_near_duplicates(documents(spark, rows), tile_sets=48),
        brute_force_near_dedup(rows),
    )


def test_templated_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    original_links_within = near_dedup._links_within
    replication_factors = []

    def record_replication(tiles_df, *args):
        replication_factors.append(
            tiles_df.count() / tiles_df.select("tile.area", "doc_id").distinct().count()
        )
        return original_links_within(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_links_within", record_replication)
    monkeypatch.setattr(
        lsh_forest, "candidates", lambda *_: small_table(spark, [], "a long, b long")
    )
    # With 120 shared shingles, suffix lengths of (20, 20) or (19, 21) words give a Jaccard similarity of exactly 0.75.
    suffix_lengths = [25] * 400 + [19, 20, 20, 21, 22]
    templated_texts = [
        f"{prose('template', 124)} {prose(seed, length, 10**9)}"
        for seed, length in enumerate(suffix_lengths)
    ]
    rows = list(enumerate([*templated_texts, f"{templated_texts[0]} more"]))
    assert_rows(
        find_near_duplicates(documents(spark, rows), tile_sets=48),
        brute_force_near_dedup(rows),
    )
    assert replication_factors[0] < 2


def test_near_dedup_handles_edge_case_rows(spark):
    extra_texts = [
        "ONE",
        "Few Words here",
        "few  words\nHERE",
        "few words",
        "É",
        "é",
        prose("long", 59_000),
    ]
    rows = [*edge_case_rows(), *enumerate(extra_texts, start=200)]
    assert_rows(
        find_near_duplicates(documents(spark, rows)), brute_force_near_dedup(rows)
    )
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_large_cluster_is_connected_with_few_candidates_per_document(spark):
    rows = [
        (seed, apply_random_edits(prose("star", 200), 3 * bool(seed), seed))
        for seed in range(600)
    ]
    sketches_df = compute_sketches(texts(documents(spark, rows)), MinHashSettings())
    pairs = lsh_forest.candidates(sketches_df, MinHashSettings()).collect()
    assert len(pairs) <= 3 * len(rows)
    assert set(reachable(range(600), pairs).values()) == {0}


def test_documents_sharing_only_a_passage_are_excluded_from_lsh_forest(spark):
    rows = [(seed, f"{prose('passage', 60)} {prose(seed, 150)}") for seed in range(200)]
    rows.append((200, apply_random_edits(rows[7][1], 2, 0)))
    with ScratchSpace(spark) as scratch:
        sketches_df = compute_sketches(texts(documents(spark, rows)), MinHashSettings())
        assert_rows(
            lsh_forest.drop_isolated_sketches(
                sketches_df, MinHashSettings(), scratch
            ).select("doc_id"),
            [(7,), (200,)],
        )


def test_leaves_are_deeper_in_dense_regions():
    sparse, dense = [4, 4], [9, 9, 5, 7, 7]
    left, right = lsh_forest.find_leaf_neighbours(
        np.array([*sparse, -1, *dense]), leaf_size=3
    )
    adjacent = {(0, 1), (1, 2), (3, 4), (4, 5), (5, 6), (6, 7), (7, 8)}
    assert set(zip(left, right)) == adjacent | {(0, 2), (3, 5), (6, 8)}


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_on_chain_and_star_graphs(spark, links_per_task):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[201:380]),
    ]
    edges += [*zip(nodes[380::2], nodes[381::2])] * 2
    with ScratchSpace(spark) as scratch:
        components_df = connected_components(
            small_table(spark, edges, "a long, b long"), scratch, links_per_task
        )
        assert_rows(components_df, reachable(nodes, edges).items())
        assert components_df.select(F.count_distinct("component")).first()[0] == 12
