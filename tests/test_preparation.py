import math
import random
import statistics
from datetime import date
from decimal import Decimal

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.operators.columns import (
    PrepSettings,
    FeatureRoles,
    feature_columns,
    filter_labelled_rows,
    prepare,
)
from holdfast.operators.preparation import (
    Median,
    Preparation,
    fit_category_index,
    learn_medians,
)
from holdfast.operators.profiles import profile_scoring_inputs, profile_feature_roles
from holdfast.operators.sketches import estimate_medians, estimate_slots
from holdfast.plans import features
from holdfast.workspace import small_table
from tests.support import assert_rows, run_duckdb_query, arrow_to_tuples

NAN, INFINITY = float("nan"), float("inf")
MIXED_SCHEMA = "id int, kind string, amount decimal(5,2), calls int, flag boolean, rating double, cohort date"
FEATURES = ["kind", "amount", "calls", "flag", "rating", "cohort"]


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (1, "b", Decimal("1.25"), 2, True, None, date(2021, 1, 1)),
        (2, "a", None, 3, False, NAN, date(2020, 1, 1)),
        (3, "", Decimal("1.50"), None, None, None, date(2020, 1, 1)),
        (4, None, Decimal("9.00"), None, True, NAN, date(2020, 1, 1)),
    ]
    return small_table(spark, rows, MIXED_SCHEMA)


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        (1, "a", None, None, None, 4.0, date(2021, 1, 1)),
        (2, "A", Decimal("0.00"), 7, False, NAN, None),
        (3, None, Decimal("2.00"), 2, True, None, date(2025, 1, 1)),
    ]
    return small_table(spark, rows, MIXED_SCHEMA)


def test_feature_roles_are_inferred_from_schema(training):
    assert FeatureRoles.of(training.schema, FEATURES) == FeatureRoles(
        ("amount", "calls", "flag", "rating"), ("kind", "cohort")
    )


@pytest.mark.parametrize(
    "kind",
    [
        "timestamp",
        "timestamp_ntz",
        "binary",
        "array<int>",
        "struct<a int>",
        "map<int, int>",
    ],
)
def test_unsupported_feature_types_are_rejected(spark, kind):
    with pytest.raises(TypeError, match="cannot be features"):
        FeatureRoles.of(StructType.fromDDL(f"odd {kind}"), ["odd"])


def test_unknown_columns_are_rejected(training):
    with pytest.raises(ValueError, match="lacks the columns"):
        prepare(training, PrepSettings(["id", "typo"]))
    with pytest.raises(ValueError, match="lacks the columns"):
        feature_columns(training.schema, "label")


def test_only_null_and_nan_are_missing(spark):
    rows = [
        ("", 1.0, None),
        ("NaN", 2.0, 1),
        ("null", INFINITY, 1),
        (None, 4.0, 1),
        ("x", NAN, 1),
        ("y", None, 1),
    ]
    df = small_table(spark, rows, "text string, number double, other int")
    assert_rows(
        prepare(df, PrepSettings(["text", "number"])), [row[:2] for row in rows[:3]]
    )
    assert prepare(df, PrepSettings(["text"], drop_missing=False)).count() == 6
    assert filter_labelled_rows(df, "number").count() == 4
    assert_rows(
        profile_feature_roles(df, ["text", "number"]),
        [("text", "categorical", 0, 1, 5), ("number", "numeric", 0, 2, 4)],
    )


def test_medians_match_python_reference(spark, either_size):
    rng = random.Random(2)
    columns = {
        "even": [rng.gauss(0, 1e6) for _ in range(200)],
        "odd": [NAN, *(rng.random() for _ in range(199))],
        "tied": [float(rng.choice([0, 0, 1, 5])) for _ in range(200)],
        "halves": [0.0, 1.0] * 100,
        "huge": [1.7e308, 1.5e308] + [None] * 198,
        "single": [3.0] + [None] * 199,
    }
    df = small_table(
        spark,
        list(zip(*columns.values())),
        ", ".join(f"{name} double" for name in columns),
    )
    for name, median in learn_medians(df, list(columns)).items():
        values = [
            Decimal(value)
            for value in columns[name]
            if value is not None and not math.isnan(value)
        ]
        assert median == Median(
            len(values), pytest.approx(float(statistics.median(values)), rel=1e-15)
        )


def test_categories_follow_code_point_order_with_nulls_last(spark, either_size):
    sorted_values = [
        *sorted(
            [
                "",
                " ",
                "null",
                "A",
                "a",
                "é",
                "e\u0301",
                "ｃ",
                "💳",
                "x" * 5_000,
                *map(str, range(20)),
            ]
        ),
        None,
    ]
    df = small_table(
        spark, [(value,) for value in sorted_values[::-1] * 2], "kind string"
    )
    assert_rows(
        fit_category_index(df, ["kind"]),
        [("kind", slot, value, 2) for slot, value in enumerate(sorted_values)],
    )


def test_vectors_contain_imputed_numerics_then_one_hot_categories(
    training, requests, folder
):
    Preparation.fit(training, FEATURES).save(folder)
    preparation = Preparation.load(folder)
    expected_dense = [
        (1, [1.5, 2.5, 1.0, 0.0, 1.0, 0.0, 0.0, 0.0, 1.0]),
        (2, [0.0, 7.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]),
        (3, [2.0, 2.0, 1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0]),
    ]
    encoded_df = preparation.encode(requests)
    assert preparation.width == 9
    slot_names = [
        "kind=",
        "kind=a",
        "kind=b",
        "kind is null",
        "cohort=2020-01-01",
        "cohort=2021-01-01",
    ]
    categories_df = folder.spark.read.parquet((folder / "categories").path)
    assert_rows(
        categories_df.select("position", "slot_name"), enumerate(slot_names, start=3)
    )
    assert_rows(encoded_df.select("id", preparation.dense_vector()), expected_dense)
    expected_sparse = [
        (key, [(slot, value) for slot, value in enumerate(vector) if value])
        for key, vector in expected_dense
    ]
    assert_rows(encoded_df.select("id", preparation.sparse_vector()), expected_sparse)


def test_large_vocabulary_is_joined_instead_of_inlined(spark, either_size):
    categories = [*(f"model {n:03}" for n in range(100)), None]
    preparation = Preparation.fit(
        small_table(spark, [(value,) for value in categories], "kind string"), ["kind"]
    )
    assert preparation.vocabularies["kind"].values is None
    input_values = ["model 000", None, "unseen"] * 20 + ["model 099", "rare"]
    encoded_df = preparation.encode(
        small_table(spark, [(value,) for value in input_values], "kind string")
    )
    assert_rows(
        encoded_df.select("kind", preparation.one_hot("kind")),
        [(v, [int(v == c) for c in categories]) for v in input_values],
    )


def test_mllib_sparse_vectors_match_dense_vectors(spark):
    df = spark.range(90).selectExpr(
        "nullif(id, 3) AS number",
        "string(id) AS many",
        "string(nullif(id % 3, 0)) AS few",
    )
    preparation = Preparation.fit(df.filter("many != '5'"), df.columns)
    encoded_df = preparation.with_ml_vector(preparation.encode(df), "vector")
    pairs = encoded_df.select("vector", preparation.dense_vector()).collect()
    assert len(pairs) == 90
    assert all(
        isinstance(vector, SparseVector) and vector.toArray().tolist() == dense
        for vector, dense in pairs
    )


def test_fit_on_empty_or_all_null_data(training, requests, folder):
    Preparation.fit(training.limit(0), FEATURES).save(folder)
    empty_prep = Preparation.load(folder)
    assert_rows(
        empty_prep.encode(requests).select(
            empty_prep.dense_vector(), empty_prep.sparse_vector()
        ),
        [([], [])] * 3,
    )
    all_null_prep = Preparation.fit(training.filter("id = 4"), ["kind"])
    assert_rows(
        all_null_prep.encode(requests).select("id", all_null_prep.one_hot("kind")),
        [(1, [0]), (2, [0]), (3, [1])],
    )


def test_infinite_values_are_rejected(training, requests):
    with pytest.raises(Exception, match="calls holds an infinite value"):
        learn_medians(
            training.withColumn("calls", F.col("calls") * INFINITY), ["calls"]
        )
    preparation = Preparation.fit(training, FEATURES)
    for name in ("calls", "rating"):
        with pytest.raises(Exception, match=f"{name} holds an infinite value"):
            requests.withColumn(name, F.col(name) * -INFINITY).select(
                preparation.filled(name)
            ).collect()
    infinite_rating_df = preparation.encode(
        requests.withColumn("rating", F.lit(INFINITY))
    )
    assert (
        len(infinite_rating_df.select(preparation.dense_vector()).collect())
        == requests.count()
    )
    with pytest.raises(Exception, match="rating holds an infinite value"):
        infinite_rating_df.select(
            preparation.unless_infinite(preparation.dense_vector())
        ).collect()


def test_encode_rejects_missing_features_and_changed_roles(training, requests):
    preparation = Preparation.fit(training, FEATURES)
    with pytest.raises(ValueError, match="lacks the columns"):
        preparation.encode(requests.drop("calls"))
    with pytest.raises(TypeError, match="changed between"):
        preparation.encode(requests.withColumn("calls", F.lit("3")))


def test_input_profile_counts_values_not_covered_by_training_data(training, requests):
    expected = [
        ("kind", 1 / 4, 1 / 3, 1),
        ("amount", 1 / 4, 1 / 3, 1),
        ("calls", 2 / 4, 1 / 3, 1),
        ("flag", 1 / 4, 1 / 3, 0),
        ("rating", 1.0, 2 / 3, 1),
        ("cohort", 0.0, 1 / 3, 1),
    ]
    assert_rows(profile_scoring_inputs(training, requests, FEATURES), expected)
    assert_rows(
        profile_scoring_inputs(training.limit(0), requests.limit(0), FEATURES),
        [(name, None, None, 0) for name in FEATURES],
    )


def test_estimates_on_small_dataset_with_missing_values(training):
    assert_rows(
        estimate_medians(training, ["amount", "rating"]),
        [("amount", 3, 1.5), ("rating", 0, None)],
    )
    assert_rows(
        estimate_slots(training, ["kind", "cohort"]), [("kind", 1, 4), ("cohort", 0, 2)]
    )
    assert_rows(estimate_slots(training.limit(0), ["kind"]), [("kind", 0, 0)])


def test_estimates_on_large_dataset(spark):
    df = spark.range(2_000_000).withColumn("text", F.col("id").cast("string"))
    assert estimate_medians(df, ["id"]).first().median == pytest.approx(
        1_000_000, abs=2_000
    )
    assert estimate_slots(df, ["text"]).first().slot_estimate == pytest.approx(
        2_000_000, rel=0.05
    )


def test_estimates_on_sample_tables(spark, tables):
    for name, count, median in features.approx_medians(spark, tables).collect():
        table = (
            "billing_features"
            if name in ("amount_due", "days_overdue")
            else "usage_feed"
        )
        query = f"SELECT {name}::DOUBLE AS v FROM {table} WHERE NOT isnan(v) ORDER BY v"
        values = run_duckdb_query(tables, query)["v"].to_pylist()
        assert count == len(values)
        assert (
            values[math.floor(0.499 * count) - 1]
            <= median
            <= values[math.ceil(0.501 * count)]
        )
    for name, null_count, slot_estimate in features.approx_category_counts(
        spark, tables
    ).collect():
        count_exprs = f"count(*) - count({name}), count(DISTINCT {name})"
        query = (
            f"SELECT {count_exprs} FROM subscriber_snapshots WHERE cancelled IN (0, 1)"
        )
        ((expected_null_count, distinct_count),) = arrow_to_tuples(
            run_duckdb_query(tables, query)
        )
        assert null_count == expected_null_count
        assert slot_estimate == pytest.approx(
            distinct_count + bool(null_count), rel=0.05
        )
