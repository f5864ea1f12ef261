import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from holdfast.operators.asof import History, as_of_join, bitemporal_as_of_join
from holdfast.operators.feature_tables import FeatureTable, get_latest_features
from holdfast.operators.joins import BROADCAST_LIMIT, lookup_join
from holdfast.operators.lookups import (
    Lookup,
    add_features,
    lookup_final_and_known,
    monthly_coverage,
)
from holdfast.operators.ordering import ROWS_PER_SLICE
from holdfast.plans import jobs
from holdfast.workspace import materialize, small_table
from tests.support import assert_rows, physical_plan, session_settings

SPINE_SCHEMA = "id int, customer bigint, seen timestamp_ntz"
VERSIONS_SCHEMA = "key bigint, since timestamp_ntz, value double"
FEED_SCHEMA = (
    "key bigint, since timestamp_ntz, loaded timestamp_ntz, reading int, value double"
)
LOOKUP = Lookup("history", ["customer"], "seen")


def day(offset):
    return (
        None
        if offset is None
        else datetime(2024, 3, 1, 2, 30) + timedelta(days=offset, microseconds=1)
    )


def history(spark, rows):
    return {
        "history": FeatureTable(
            "history", small_table(spark, rows, VERSIONS_SCHEMA), ["key"], "since"
        )
    }


@pytest.fixture(scope="module")
def messy():
    """Return a spine and raw feed with key and timestamp skew, nulls, duplicates and load times before event times."""
    rng = random.Random(3)

    def random_key():
        return rng.choice([7, 7, 7, None, rng.randrange(25), rng.randrange(25)])

    def random_time():
        return day(rng.choice([9, 9, None, *rng.sample(range(30), 5)]))

    spine = [(n, random_key(), random_time()) for n in range(250)]
    feed = [
        (
            random_key(),
            random_time(),
            day(rng.randrange(30)),
            n,
            rng.choice([None, float("nan"), n / 2]),
        )
        for n in range(400)
    ]
    return spine, feed + feed[:40] + [(7, day(9), day(9), 999, 1.0)] * 150


def best(feed, customer, as_of, loaded_by=datetime.max):
    if customer is None or as_of is None:
        return None
    candidates = [
        row
        for row in feed
        if row[0] == customer and row[1] and row[1] <= as_of and row[2] <= loaded_by
    ]
    return max(candidates, key=lambda row: row[1:4], default=None)


def make_raw_feature_table(spark, feed):
    return FeatureTable(
        "history",
        small_table(spark, feed, FEED_SCHEMA),
        ["key"],
        "since",
        ["loaded", "reading"],
    )


def test_as_of_lookup_returns_effective_version_including_nulls(spark, either_size):
    tables = history(
        spark,
        [
            (1, day(10), 1.0),
            (1, day(20), None),
            (1, day(30), 3.0),
            (None, day(1), 9.0),
            (2, None, 9.0),
        ],
    )
    cases = [
        (1, 5, None),
        (1, 10, 1.0),
        (1, 25, None),
        (1, 31, 3.0),
        (2, 20, None),
        (None, 20, None),
        (1, None, None),
    ]
    expected = [
        (n, key, day(offset), value) for n, (key, offset, value) in enumerate(cases)
    ]
    spine_df = small_table(spark, [row[:3] for row in expected * 2], SPINE_SCHEMA)
    assert_rows(add_features(spine_df, [LOOKUP], tables), expected * 2)


@pytest.mark.parametrize("few_rows", [False, True])
def test_raw_feed_lookup_matches_brute_force(spark, either_size, messy, few_rows):
    spine, feed = messy
    lookup = Lookup("history", ["customer"], "seen", ["reading", "value"])
    result_df = add_features(
        small_table(spark, spine, SPINE_SCHEMA),
        [lookup],
        {"history": make_raw_feature_table(spark, feed)},
        True,
        few_rows,
    )
    matches = [best(feed, *row[1:]) for row in spine]
    assert_rows(
        result_df,
        [
            (*row, *(match[3:] if match else (None, None)), bool(match))
            for row, match in zip(spine, matches)
        ],
    )


def test_final_and_known_versions_match_brute_force(spark, either_size, messy):
    spine, feed = messy
    result_df = lookup_final_and_known(
        small_table(spark, spine, SPINE_SCHEMA),
        LOOKUP,
        make_raw_feature_table(spark, feed),
        "loaded",
    )
    expected = [
        (
            n,
            *(
                match and match[3]
                for match in (best(feed, key, ts), best(feed, key, ts, ts))
            ),
        )
        for n, key, ts in spine
    ]
    assert_rows(
        result_df.select("id", "final.reading", F.col("known.reading").alias("known")),
        expected,
    )


def test_bitemporal_join_with_independent_timestamps_matches_brute_force(
    spark, either_size, messy
):
    spine, feed = messy
    rng = random.Random(5)
    rows = [(*row, day(rng.randrange(30))) for row in spine] + [(-1, 7, day(29), None)]
    versions = History(
        small_table(spark, feed, FEED_SCHEMA),
        ["key"],
        "since",
        ["since", "loaded", "reading"],
    )
    spine_df = small_table(spark, rows, f"{SPINE_SCHEMA}, sent timestamp_ntz")
    result_df = bitemporal_as_of_join(
        spine_df, ["customer"], "seen", "sent", "won", versions, "loaded"
    )
    matches = [
        sent_at and best(feed, key, seen_at, sent_at)
        for _, key, seen_at, sent_at in rows
    ]
    assert_rows(
        result_df.select("id", "won.reading"),
        [(row[0], match and match[3]) for row, match in zip(rows, matches)],
    )


def test_composite_keys_are_compared_exactly(spark, either_size):
    plans_df = small_table(
        spark,
        [("a", "x", 1), ("a", "", 2), ("é", "x", None)],
        "plan string, market string, price int",
    )
    cases = [
        ("a", "x", 1, True),
        ("A", "x", None, False),
        ("a ", "x", None, False),
        ("a", "", 2, True),
    ]
    cases += [
        ("a", None, None, False),
        ("e\u0301", "x", None, False),
        ("é", "x", None, True),
    ]
    expected = [(n, *row) for n, row in enumerate(cases * 12)]
    spine_df = small_table(
        spark, [row[:3] for row in expected], "id int, p string, m string"
    )
    tables = {"plans": FeatureTable("plans", plans_df, ["plan", "market"])}
    assert_rows(
        add_features(
            spine_df, [Lookup("plans", ["p", "m"])], tables, flag_matches=True
        ),
        expected,
    )


def test_row_with_null_timestamp_still_matches_unversioned_features(spark, either_size):
    profiles = FeatureTable(
        "profiles",
        small_table(spark, [(1, "gold")], "key bigint, tier string"),
        ["key"],
    )
    tables = {"profiles": profiles, **history(spark, [(1, day(10), 1.0)])}
    expected = [
        (n, 1, day(offset), value, "gold")
        for n, (offset, value) in enumerate([(None, None), (11, 1.0)] * 20)
    ]
    spine_df = small_table(spark, [row[:3] for row in expected], SPINE_SCHEMA)
    assert_rows(
        add_features(spine_df, [LOOKUP, Lookup("profiles", ["customer"])], tables),
        expected,
    )


def test_accepts_single_join_key_as_string(spark):
    profiles = FeatureTable(
        "profiles", small_table(spark, [(1, "gold")], "key bigint, tier string"), "key"
    )
    result_df = add_features(
        spark.range(2), [Lookup("profiles", "id")], {"profiles": profiles}
    )
    assert_rows(result_df, [(0, None), (1, "gold")])


def test_empty_inputs(spark, either_size):
    spine_df = small_table(spark, [(1, 1, day(1))], SPINE_SCHEMA)
    assert_rows(
        add_features(spine_df, [LOOKUP], history(spark, [])), [(1, 1, day(1), None)]
    )
    assert_rows(
        add_features(
            spine_df.limit(0),
            [LOOKUP],
            history(spark, [(1, day(0), 1.0)]),
            few_rows=True,
        ),
        [],
    )


def test_rejects_invalid_lookups(spark):
    spine_df = small_table(spark, [], SPINE_SCHEMA)
    tables = history(spark, [(1, day(1), 1.0)])
    with pytest.raises(TypeError, match="customer is int"):
        add_features(spine_df.withColumn("customer", F.lit(1)), [LOOKUP], tables)
    with pytest.raises(TypeError, match="seen is date"):
        add_features(spine_df.withColumn("seen", F.current_date()), [LOOKUP], tables)
    with pytest.raises(ValueError, match="collide"):
        add_features(spine_df.withColumn("VALUE", F.lit(1)), [LOOKUP], tables)
    with pytest.raises(ValueError, match="collide"):
        add_features(spine_df, [LOOKUP, LOOKUP], tables)
    with pytest.raises(ValueError, match="needs a time"):
        add_features(spine_df, [Lookup("history", ["customer"])], tables)
    with pytest.raises(ValueError, match="is keyed by"):
        add_features(spine_df, [Lookup("history", ["customer", "id"], "seen")], tables)
    with pytest.raises(ValueError, match="repeats 1 keys"):
        add_features(
            spine_df, [LOOKUP], history(spark, [(1, day(1), 1.0), (1, day(1), 2.0)])
        )


def test_broadcasts_only_tables_within_size_limit(spark):
    spine_df = small_table(spark, [(1, 1, day(1))], SPINE_SCHEMA)
    tables = history(spark, [(1, day(1), 1.0)])
    tables["profiles"] = FeatureTable(
        "profiles",
        small_table(spark, [(1, "gold")], "key bigint, tier string"),
        ["key"],
    )
    lookups = [LOOKUP, Lookup("profiles", ["customer"])]
    assert (
        physical_plan(add_features(spine_df, lookups, tables)).count(
            "BroadcastHashJoin"
        )
        == 2
    )
    with session_settings(spark, {BROADCAST_LIMIT: 10}):
        plan = physical_plan(add_features(spine_df, lookups, tables))
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_as_of_join_spreads_skewed_key_and_timestamp_across_partitions(spark):
    spine_df = spark.range(60_000).select(
        "id", F.lit(1).alias("key"), F.lit(5).alias("at")
    )
    versions = History(
        spark.range(10).select(F.lit(1).alias("key"), F.col("id").cast("int")),
        ["key"],
        "id",
        ["id"],
    )
    with session_settings(
        spark,
        {ROWS_PER_SLICE: 500, "spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        result_df = as_of_join(spine_df, ["key"], "at", {"found": versions}).filter(
            "found.id = 5"
        )
        partition_sizes = [
            size
            for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(90_000, numPartitions=9).select(
        F.expr("if(id % 3 = 0, 7, id)").alias("key")
    )
    lookup_df = spark.range(60_000).withColumn("double", F.col("id") * 2)
    shuffle_join_conf = {BROADCAST_LIMIT: -1, "spark.sql.adaptive.enabled": False}
    with session_settings(spark, {ROWS_PER_SLICE: 500, **shuffle_join_conf}):
        result_df = lookup_join(skewed_df, ["key"], lookup_df, ["id"]).filter(
            "double <=> if(key < 60000, key * 2, NULL)"
        )
        partition_sizes = [
            size
            for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 10_000


def test_feature_age_ignores_daylight_saving_time(spark):
    tables = history(spark, [(1, datetime(2024, 3, 10, 1, 0), 1.0)])
    spine_df = small_table(
        spark,
        [(1, 1, datetime(2024, 3, 10, 2, 59, 59)), (2, 1, datetime(2024, 3, 10, 5, 0))],
        SPINE_SCHEMA,
    )
    coverage_df = monthly_coverage(
        spine_df, ["customer"], "seen", [tables["history"]], stale_hours=4
    )
    assert_rows(coverage_df, [("history", date(2024, 3, 1), 2, 2, 1, 2.5, 4)])


def test_latest_features_include_entities_from_all_tables(spark):
    profiles = FeatureTable(
        "profiles",
        small_table(spark, [(1, "gold"), (2, None)], "key bigint, tier string"),
        ["key"],
    )
    versions = history(
        spark, [(1, day(1), 1.0), (1, day(2), None), (3, day(1), 3.0), (4, None, 4.0)]
    )["history"]
    assert_rows(
        get_latest_features([profiles, versions]),
        [(1, "gold", day(2), None), (2, None, None, None), (3, None, day(1), 3.0)],
    )


def test_second_feed_view_adds_no_file_scan(spark, tiny_tables, as_if_large):
    plans = (
        physical_plan(jobs()[f"point_in_time_{name}"](spark, tiny_tables))
        for name in ("raw_feed", "as_loaded")
    )
    one_view_scans, two_view_scans = (plan.count("FileScan parquet") for plan in plans)
    assert one_view_scans == two_view_scans


def test_slice_boundary_scan_pushes_down_hot_key_filter(spark, as_if_large):
    versions_df = materialize(
        small_table(
            spark,
            [(7, day(0), 1.0), (8, day(0), 2.0), (9, day(0), 3.0)],
            VERSIONS_SCHEMA,
        )
    )
    spine = [(n, 7 + n % 2, day(n)) for n in range(200)] + [(200, 9, day(1))]
    result_df = as_of_join(
        small_table(spark, spine, SPINE_SCHEMA),
        ["customer"],
        "seen",
        {"last": History(versions_df, ["key"], "since", ["value"])},
    )
    assert "In(key, [7,8])" in physical_plan(result_df)
    assert_rows(
        result_df.select("id", "last.value"),
        [(n, customer - 6.0) for n, customer, _ in spine],
    )
