import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.operators.splits import (
    MAX_CLASSES,
    SplitSettings,
    side,
    count_rows_by_split,
    stratified_split_by_group,
    stable_split,
    stratified_folds,
    stratified_split,
    training_quotas,
    with_shuffled_position,
)
from holdfast.plans import features
from holdfast.workspace import small_table
from tests.support import assert_rows, session_settings


def classes(spark, **class_sizes):
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    return small_table(spark, list(enumerate(labels)), "id bigint, label string")


def held_out(split_df):
    return {row.id for row in side(split_df, "test").collect()}


@given(st.lists(st.integers(20, 10**12), min_size=1, max_size=6), st.floats(0.1, 0.9))
def test_quotas_sum_to_train_count_and_preserve_class_proportions(sizes, test_fraction):
    total = sum(sizes)
    train_count = total - math.ceil(test_fraction * total)
    quotas = training_quotas(dict(enumerate(sizes)), SplitSettings(test_fraction))
    assert sum(quotas.values()) == train_count
    assert all(
        abs(quotas[label] * total - size * train_count) < total
        for label, size in enumerate(sizes)
    )


def test_quotas_break_remainder_ties_by_smaller_label():
    assert training_quotas({10: 5, 2: 5}, SplitSettings(3)) == {2: 4, 10: 3}


@pytest.mark.parametrize(
    "test_size, expected",
    [
        (0.25, [("a", 750, 251), ("b", 224, 75), ("c", 2, 0)]),
        (3, [("a", 999, 2), ("b", 298, 1), ("c", 2, 0)]),
    ],
)
def test_stratified_split_has_exact_sizes(spark, test_size, expected):
    split_df = stratified_split(
        classes(spark, a=1001, b=299, c=2), ["id"], "label", SplitSettings(test_size)
    )
    assert_rows(count_rows_by_split(split_df, ["label"]), expected)


def test_stratified_split_has_exact_sizes_with_large_buckets(spark, as_if_large):
    df = spark.range(100_001).withColumn("label", F.col("id") < 40_000)
    assert_rows(
        count_rows_by_split(stratified_split(df, ["id"], "label"), ["label"]),
        [(True, 30_000, 10_000), (False, 45_000, 15_001)],
    )


def test_split_depends_on_seed_but_not_on_partitioning_or_id_order(spark):
    df = classes(spark, a=1500, b=500)
    test_ids = held_out(stratified_split(df, ["id"], "label"))
    assert test_ids == held_out(
        stratified_split(
            df.repartition(7).sortWithinPartitions(F.desc("id")), ["id"], "label"
        )
    )
    assert (
        len(
            test_ids
            & held_out(
                stratified_split(df, ["id"], "label", SplitSettings(random_state=43))
            )
        )
        < 180
    )
    assert all(
        90 < count < 160
        for count in Counter(row_id // 500 for row_id in test_ids).values()
    )


def test_split_distinguishes_composite_keys_with_nulls(spark):
    keys = [pair for n in range(40) for pair in ((str(n), None), (None, str(n)))]
    df = small_table(
        spark, [(*key, 0) for key in keys], "a string, b string, label int"
    )
    assert_rows(
        count_rows_by_split(
            stratified_split(df, ["a", "b"], "label", SplitSettings(21))
        ),
        [(59, 21)],
    )


def test_rejects_tables_that_cannot_be_stratified(spark):
    for df, test_size, message in [
        (classes(spark, a=9, b=1), 0.25, "at least two rows"),
        (classes(spark, a=9, b=9), 1, "one per class"),
        (classes(spark, a=9, b=9), 17, "one per class"),
        (classes(spark), 0.25, "no labelled rows"),
        (
            classes(spark, a=9).withColumn("label", F.lit(None).cast("int")),
            0.25,
            "is missing",
        ),
        (
            spark.range(500).withColumn("label", F.col("id")),
            0.25,
            "more than 100 classes",
        ),
    ]:
        with pytest.raises(ValueError, match=message):
            stratified_split(df, ["id"], "label", SplitSettings(test_size))


@pytest.mark.parametrize("size", [0, 1.0, -0.1, "0.25", True])
def test_rejects_invalid_test_size(size):
    with pytest.raises(ValueError, match="test_size"):
        SplitSettings(size)


def test_rejects_duplicate_keys_that_prevent_exact_split_sizes(spark, either_size):
    df = spark.range(1_000).selectExpr("id % 6 AS id", "id % 2 AS label", "1 AS part")
    with pytest.raises(ValueError, match="keys do not identify a row"):
        stratified_split(df, ["id"], "label")
    with pytest.raises(Exception, match="keys do not identify a row"):
        stratified_split_by_group(
            df, "part", ["id"], "label", SplitSettings()
        ).collect()


def test_max_classes_is_configurable(spark):
    df = spark.range(40).withColumn("label", F.col("id") % 4)
    with session_settings(spark, {MAX_CLASSES: 3}), pytest.raises(
        ValueError, match="more than 3 classes"
    ):
        stratified_split(df, ["id"], "label")
    many_classes_df = spark.range(1_200).withColumn("label", F.col("id") % 150)
    with session_settings(spark, {MAX_CLASSES: 150}):
        assert (
            stratified_split(many_classes_df, ["id"], "label")
            .filter("split_name = 'test'")
            .count()
            == 300
        )


@pytest.mark.parametrize("size", [0.3, 7])
def test_split_by_group_matches_splitting_each_group_separately(
    spark, as_if_large, size
):
    settings = SplitSettings(size)
    df = spark.range(157).selectExpr(
        "id", "int(id < 40) AS part", "id % 7 % 3 AS label"
    )
    expected = [
        stratified_split(
            df.filter(f"part = {part}"), ["id"], "label", settings
        ).collect()
        for part in (0, 1)
    ]
    assert_rows(
        stratified_split_by_group(df, "part", ["id"], "label", settings),
        expected[0] + expected[1],
    )


def test_stratified_folds_assign_remainder_to_first_folds(spark):
    folds_df = stratified_folds(
        classes(spark, a=11, b=2), ["id"], "label", folds=3, seed=1
    )
    assert_rows(
        folds_df.groupBy("label", "fold").count(),
        [("a", 1, 4), ("a", 2, 4), ("a", 3, 3), ("b", 1, 1), ("b", 2, 1)],
    )


def test_stable_split_preserves_assignments_as_table_grows(spark):
    test_ids_before, test_ids_after = (
        held_out(stable_split(spark.range(count), ["id"])) for count in (2_000, 10_000)
    )
    assert test_ids_before == {row_id for row_id in test_ids_after if row_id < 2_000}
    assert abs(len(test_ids_after) - 2_500) <= 201


def test_shuffled_positions_are_a_permutation(spark, either_size):
    positions = dict(with_shuffled_position(spark.range(300), ["id"], seed=1).collect())
    assert sorted(positions.values()) == list(range(300))
    assert sum(row_id == position for row_id, position in positions.items()) < 8


def test_both_split_jobs_cover_every_labelled_snapshot(spark, tables):
    exact, approx = (
        {
            row.cancelled: row
            for row in count_rows_by_split(job(spark, tables), ["cancelled"]).collect()
        }
        for job in (features.stratified_split, features.approx_stratified_split)
    )
    class_sizes = {
        label: row.train_count + row.test_count for label, row in approx.items()
    }
    quotas = training_quotas(class_sizes, SplitSettings())
    for label, size in class_sizes.items():
        assert (exact[label].train_count, exact[label].test_count) == (
            quotas[label],
            size - quotas[label],
        )
        assert abs(approx[label].test_count - size / 4) <= 2 * math.sqrt(size) + 1
