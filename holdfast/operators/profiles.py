"""Per-feature profiles for feature selection and for validating data before scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.missing import as_category, as_number, is_missing
from holdfast.functions.reshape import explode_records
from holdfast.operators.columns import FeatureRoles


def profile_feature_roles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's role, its position within that role, and its missing and non-missing counts."""
    roles = FeatureRoles.of(df.schema, features)
    missing_counts = {
        name: F.count_if(is_missing(df.schema[name])) for name in features
    }
    return df.select(
        explode_records(
            {
                "feature": name,
                "role": role,
                "role_position": position,
                "missing_count": missing_counts[name],
                "present_count": F.count("*") - missing_counts[name],
            }
            for role, names in (
                ("numeric", roles.numeric),
                ("categorical", roles.categorical),
            )
            for position, name in enumerate(names)
        )
    )


def profile_scoring_inputs(
    training_df: DataFrame, requests_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's missing rate in both datasets and the number of requests with unseen values.

    A numeric value is unseen if it is outside the training range, and a category if it never occurs
    in training. The model scores such rows silently, so use this report to detect them.
    """
    roles = FeatureRoles.of(training_df.schema, features)
    combined_df = training_df.select(
        *features, F.lit(True).alias("_training")
    ).unionByName(requests_df.select(*features, F.lit(False).alias("_training")))
    ranges_df = training_df.agg(
        F.count("*"),
        *(F.array(F.min(as_number(n)), F.max(as_number(n))) for n in roles.numeric),
    )
    category_exprs = {name: as_category(name) for name in roles.categorical}
    # Bucket numeric values as in range or out of range; only the in-range bucket occurs in training.
    for name, (min_value, max_value) in zip(roles.numeric, ranges_df.first()[1:]):
        in_range = (
            F.lit(False)
            if min_value is None
            else as_number(name).between(min_value, max_value)
        )
        category_exprs[name] = F.when(
            as_number(name).isNotNull(), in_range.cast("string")
        )

    counts_df = (
        combined_df.select(
            "_training",
            explode_records(
                {"feature": name, "value": category_exprs[name]} for name in features
            ),
        )
        .groupBy("feature", "value")
        .agg(
            F.count_if("_training").alias("training"),
            F.count_if(~F.col("_training")).alias("requests"),
        )
    )
    # Add a zero-count row per feature so that it appears in the report even if both inputs are empty.
    zero_counts_df = training_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(features))), F.lit(None), F.lit(0), F.lit(0)
    )
    is_null = F.col("value").isNull()
    missing_rates = (
        F.try_divide(F.sum(F.when(is_null, F.col(count_col))), F.sum(count_col)).alias(
            name
        )
        for count_col, name in (
            ("training", "training_missing_share"),
            ("requests", "request_missing_share"),
        )
    )
    unseen_count = F.when(
        ~is_null & (F.col("training") == 0), F.col("requests")
    ).otherwise(0)
    return (
        counts_df.union(zero_counts_df)
        .groupBy("feature")
        .agg(*missing_rates, F.sum(unseen_count).alias("unseen_count"))
    )
