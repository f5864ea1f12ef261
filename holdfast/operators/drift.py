"""Measure feature drift between training data and new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.missing import as_category, as_number
from holdfast.functions.reshape import explode_records, union_by_name
from holdfast.operators.columns import FeatureRoles
from holdfast.operators.ordering import Slices, running_totals
from holdfast.workspace import materialize, small_table

_DATASETS = ("training", "new")


def population_stability(
    df: DataFrame,
    is_new: Column,
    feature_cols: Sequence[str],
    bin_count: int = 10,
    min_fraction: float = 0.0001,
) -> DataFrame:
    """Return each feature's non-empty bin count and population stability index (null if either dataset is empty).

    Numeric features are binned at the exact quantiles of the training data. Each category gets its own bin, as do
    missing values. A numeric value's bin depends on how many training values are below it, so one
    running total over the distinct values of both datasets is enough and the input is scanned once.
    """
    numeric_cols = FeatureRoles.of(df.schema, feature_cols).numeric
    feature_values = explode_records(
        (
            {
                "feature": name,
                "number": as_number(name),
                "text": F.lit(None).cast("string"),
            }
            if name in numeric_cols
            else {
                "feature": name,
                "number": F.lit(None).cast("double"),
                "text": as_category(name),
            }
        )
        for name in feature_cols
    )
    count_exprs = (
        F.count_if(~F.col("is_new")).alias("training"),
        F.count_if("is_new").alias("new"),
    )
    unpivoted_df = df.select(feature_values, is_new.alias("is_new"))
    counts_df = materialize(
        unpivoted_df.groupBy("feature", "number", "text").agg(*count_exprs)
    )

    numeric_df = counts_df.filter(F.col("number").isNotNull())
    cumulative_df = running_totals(
        numeric_df,
        Slices.sample(numeric_df, ["feature"], ["number"]),
        sums=["training"],
    )
    quantile_bin = F.expr(
        f"least({bin_count - 1}, {bin_count} * training_before DIV greatest(training_total, 1))"
    )
    sum_exprs = [F.sum(name).alias(name) for name in _DATASETS]
    binned_df = cumulative_df.groupBy("feature", quantile_bin.alias("bin")).agg(
        *sum_exprs
    )

    totals = (
        counts_df.filter(F.col("feature") == feature_cols[0]).agg(*sum_exprs).first()
    )
    expected, actual = (
        F.greatest(F.col(name) / (totals[name] or 1), F.lit(min_fraction))
        for name in _DATASETS
    )
    psi = (
        F.sum((actual - expected) * F.log(actual / expected))
        if all(totals)
        else F.lit(None).cast("double")
    )
    feature_names_df = small_table(
        df.sparkSession, [(name,) for name in feature_cols], "feature string"
    )
    all_bins_df = union_by_name(
        [binned_df, counts_df.filter(F.col("number").isNull()), feature_names_df]
    )
    return all_bins_df.groupBy("feature").agg(
        F.count("training").alias("bin_count"), psi.alias("psi")
    )
