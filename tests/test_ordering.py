import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from holdfast.operators.ordering import (
    ROWS_PER_SLICE,
    SLICE,
    Slices,
    latest_per_key,
    running_totals,
    with_position,
)
from holdfast.workspace import small_table
from tests.support import assert_rows, session_settings


def test_running_totals_match_python_reference(spark, either_size):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, "", f"rare{n}"]), n / 7 - 20, rng.randrange(9))
        for n in range(400)
    ]
    df = small_table(spark, rows, "name string, at double, amount bigint").repartition(
        5
    )

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (repr(row[0]), row[1])), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        amounts = [row[2] for row in group_rows]
        expected += [
            (*row, sum(amounts[:n]), sum(amounts), amounts[n - 1] if n else None)
            for n, row in enumerate(group_rows)
        ]
    assert_rows(
        running_totals(df, Slices.sample(df, ["name"], ["at"]), ["amount"], ["amount"]),
        expected,
    )


def test_positions_follow_code_point_order_with_nulls_first(spark, as_if_large):
    words = sorted(
        {
            "",
            " ",
            "A",
            "a",
            "é",
            "e\u0301",
            "ｃ",
            "💳",
            '"',
            "\\",
            *(f"w{n}" for n in range(60)),
        }
    )
    df = small_table(spark, [(word,) for word in [*words[::-1], None]], "word string")
    slices = Slices.sample(df, [], ["word"])
    assert slices.cuts
    assert_rows(
        with_position(df, slices), [(word, n) for n, word in enumerate([None, *words])]
    )


def test_positions_handle_extreme_float_values(spark, as_if_large):
    numbers = [
        float("-inf"),
        -1e300,
        *(n * 5e-324 for n in range(30)),
        1e300,
        float("inf"),
        float("nan"),
    ]
    rows = [(number, tiebreaker) for number in numbers for tiebreaker in range(6)]
    df = small_table(spark, rows, "number double, tie int")
    assert_rows(
        with_position(df, Slices.sample(df, [], ["number", "tie"])),
        [(*r, n) for n, r in enumerate(rows)],
    )


def test_skewed_group_is_split_across_slices(spark):
    # The hot key's values lie in a range so narrow that fixed-width bins would not split it.
    df = spark.range(300_000).select(
        F.when(F.col("id") < 100_000, -1).otherwise(F.col("id")).alias("name"),
        (F.col("id") * 1e-15).alias("at"),
    )
    with session_settings(spark, {ROWS_PER_SLICE: 2_000}):
        sliced_df = Slices.sample(df, ["name"], ["at"]).assign(df)
    assert (
        sliced_df.groupBy("name", SLICE).count().agg(F.max("count")).first()[0] < 8_000
    )


def test_positions_are_correct_with_thousands_of_slices(spark):
    df = spark.range(60_000)
    with session_settings(
        spark, {ROWS_PER_SLICE: 8, "spark.sql.shuffle.partitions": 2_000}
    ):
        slices = Slices.sample(df, [], ["id"])
    assert 4_000 < len(slices.cuts) <= 16_384
    assert with_position(df, slices).filter("id = position").count() == 60_000


@pytest.mark.parametrize("row_count", [0, 50])
def test_small_groups_are_not_split(spark, as_if_large, row_count):
    df = spark.range(row_count).withColumn("at", F.lit(1))
    assert not Slices.sample(df, ["id"], ["at"]).cuts


def test_latest_per_key_keeps_whole_rows(spark):
    rows = [
        ("old", 1, 1),
        (None, 1, 2),
        (None, 1, 2),
        ("only", None, 5),
        ("untimed", 2, None),
        ("timed", 2, 0),
    ]
    df = small_table(spark, rows, "value string, key int, version int")
    assert_rows(
        latest_per_key(df, ["key"], ["version"]),
        [(None, 1, 2), ("only", None, 5), ("timed", 2, 0)],
    )
