"""Single-pass approximate statistics that shuffle only mergeable sketches, never input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.missing import as_number
from holdfast.functions.reshape import explode_records

OVERALL = "all"

# A HyperLogLog sketch with 2**14 registers has a standard error below 1%.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a normalized rank error below 0.02% with 99% confidence.
_MEDIAN_SKETCH_SIZE = 16_384
# This quantile count and accuracy approximate a class's scores with a rank error of at most 0.0006,
# regardless of distribution or ties. The resulting AUC error is therefore at most 0.0012.
_QUANTILES, _SKETCH_ACCURACY = 1_000, 10_000
_MAX_SKETCH_TASKS = 2_048


def estimate_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's exact value count and its median from a KLL sketch (Karnin, Lang and Liberty, 2016)."""
    sketches_df = _limit_partitions(df).select(
        explode_records(
            {
                "feature": name,
                "value_count": F.count(as_number(name)),
                "sketch": F.kll_sketch_agg_double(as_number(name), _MEDIAN_SKETCH_SIZE),
            }
            for name in features
        )
    )
    median = F.when(
        F.col("value_count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))
    )
    return sketches_df.select("feature", "value_count", median.alias("median"))


def estimate_slots(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate the number of one-hot slots per feature with a HyperLogLog sketch."""
    records = []
    for name in features:
        value = F.col(name)
        null_count = F.count_if(value.isNull())
        # Hash the values first because the sketch ignores the empty string, which is a valid category.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _DISTINCT_SKETCH_BITS
        )
        cardinality = F.hll_sketch_estimate(sketch) + F.least(null_count, F.lit(1))
        records.append(
            {"feature": name, "null_count": null_count, "slot_estimate": cardinality}
        )
    return _limit_partitions(df).select(explode_records(records))


def auc_by_period(
    df: DataFrame, groups: Sequence[str], period: Column, label_col: str, score_col: str
) -> DataFrame:
    """Return exact class counts and approximate AUC per period, plus an ``all`` rollup that includes null periods."""
    sketches_df = _sketch_scores(
        df.withColumn("period", period), [*groups, "period"], label_col, score_col
    )
    # The overall distribution is a mixture of the per-period distributions, so no row is sketched twice.
    points_df = sketches_df.withColumn(
        "period", F.explode(F.array_compact(F.array("period", F.lit(OVERALL))))
    ).select(
        *groups,
        "period",
        F.when(F.col(label_col) == 1, F.col("rows")).otherwise(0).alias("positives"),
        F.when(F.col(label_col) == 0, F.col("rows")).otherwise(0).alias("negatives"),
        F.explode("quantiles").alias("point"),
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*groups, "period").orderBy("point")
    )
    tied_negatives = F.sum("negatives").over(
        Window.partitionBy(*groups, "period").orderBy("point").rangeBetween(0, 0)
    )
    u_statistic = F.sum(F.col("positives") * F.col("outranked"))
    auc = F.try_divide(
        u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
    )
    return (
        points_df.withColumn("outranked", cumulative_negatives - tied_negatives / 2)
        .groupBy(*groups, "period")
        .agg(
            *(
                F.call_function("div", F.sum(name), F.lit(_QUANTILES)).alias(name)
                for name in ("positives", "negatives")
            ),
            F.when(auc > 1, 1.0).otherwise(auc).alias("roc_auc_score"),
        )
    )


def roc_by_percent(
    df: DataFrame, groups: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Estimate the maximum TPR at each whole-percent FPR limit, for groups that contain both classes."""
    class_quantiles_df = (
        _sketch_scores(df, groups, label_col, score_col)
        .groupBy(*groups)
        .agg(
            F.max(F.when(F.col(label_col) == 1, F.col("quantiles"))).alias("positives"),
            F.max(F.when(F.col(label_col) == 0, F.col("quantiles"))).alias("negatives"),
        )
    )
    fpr_grid_df = class_quantiles_df.dropna(
        subset=["positives", "negatives"]
    ).withColumn("fpr_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
    threshold = F.get(
        "negatives", _QUANTILES - 1 - F.col("fpr_pct") * (_QUANTILES // 100)
    )
    positives_above_threshold = F.filter(
        "positives", lambda quantile: threshold.isNull() | (quantile > threshold)
    )
    return fpr_grid_df.select(
        *groups,
        "fpr_pct",
        (F.size(positives_above_threshold) / _QUANTILES).alias("tpr"),
    )


def _sketch_scores(
    df: DataFrame, groups: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    percentiles_sql = ", ".join(f"{(i + 0.5) / _QUANTILES}D" for i in range(_QUANTILES))
    return (
        _limit_partitions(df)
        .groupBy(*groups, label_col)
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx(
                score_col, F.expr(f"array({percentiles_sql})"), _SKETCH_ACCURACY
            ).alias("quantiles"),
        )
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count so that it scales with the cluster, not the data, since one task merges all sketches."""
    return df.coalesce(
        max(_MAX_SKETCH_TASKS, df.sparkSession.sparkContext.defaultParallelism)
    )
