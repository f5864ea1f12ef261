"""Join utilities: size-based broadcasting, skew handling for hot keys, and key pre-filtering."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from holdfast.functions.literals import to_lossless_json, literal_from_json
from holdfast.operators.ordering import Slices

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"

_BYTES_PER_HASH = 16
_MAX_IN_LIST_KEYS = 1_024


def fits_broadcast_threshold(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a size is within the session's broadcast threshold (``-1`` disables broadcasting)."""
    return size_in_bytes <= get_conf_bytes(spark, BROADCAST_LIMIT)


def get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    """Parse a Spark config size such as ``10MB`` into bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(conf_key).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def total_bytes(schema: StructType) -> Column:
    """Build an aggregate that estimates in-memory size, which can be many times the compressed file size."""
    row_size = F.lit(8 * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_size += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return F.coalesce(F.sum(row_size), F.lit(0))


def lookup_join(
    df: DataFrame,
    keys: Sequence[str],
    lookup_df: DataFrame,
    lookup_keys: Sequence[str],
    lookup_bytes: int | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Left-join a lookup table with at most one row per key, dropping its key columns.

    A small table is broadcast; its size is estimated unless ``lookup_bytes`` is given. Otherwise,
    sampling detects a bounded number of hot keys. Rows with those keys are broadcast-joined to just
    the matching lookup rows, and only the remaining rows are shuffled.
    """
    spark = df.sparkSession
    right_keys = [f"_their{i}" for i in range(len(keys))]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(lookup_keys, right_keys)))

    def left_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(
            right_df, _join_conditions(keys, right_keys, match_nulls), "left"
        ).drop(*right_keys)

    if lookup_bytes is None:
        lookup_bytes = lookup_df.agg(total_bytes(lookup_df.schema)).first()[0]
    if fits_broadcast_threshold(spark, lookup_bytes):
        return left_join(df, F.broadcast(lookup_df))
    if df.isStreaming or not (slices := Slices.sample(df, keys, [])).cuts:
        return left_join(df, lookup_df)

    hot_key_cols = [f"_hot{i}" for i in range(len(keys))]
    hot_keys_df = F.broadcast(slices.ends(spark).select(*keys).toDF(*hot_key_cols))
    hot_lookup_df = F.broadcast(
        lookup_df.join(
            hot_keys_df, _join_conditions(right_keys, hot_key_cols), "left_semi"
        )
    )
    hot_df, remaining_df = (
        df.join(hot_keys_df, _join_conditions(keys, hot_key_cols), how)
        for how in ("left_semi", "left_anti")
    )
    return left_join(hot_df, hot_lookup_df).union(left_join(remaining_df, lookup_df))


def _join_conditions(
    left_keys: Sequence[str], right_keys: Sequence[str], match_nulls: bool = True
) -> list[Column]:
    pairs = zip(map(F.col, left_keys), map(F.col, right_keys))
    return [
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in pairs
    ]


class KeyFilter:
    """A cheap pre-filter that keeps every row with a key in ``wanted`` but allows false positives.

    The range of the last key column is pushed down so that Parquet skips files outside it. A small set
    of integer keys is also pushed down as an IN list to skip the pages between them. If the key count
    is low enough, key hashes are broadcast, since hashes have a fixed size and keys may not.
    """

    def __init__(self, wanted: DataFrame):
        last_field = wanted.schema[-1]
        count, range_json = wanted.agg(
            F.count("*"),
            to_lossless_json(F.array(F.min(last_field.name), F.max(last_field.name))),
        ).first()
        self._span = literal_from_json(range_json, ArrayType(last_field.dataType))
        self.row_count = count
        self._hashes = None
        self._listed = ""
        if isinstance(last_field.dataType, IntegralType) and count <= _MAX_IN_LIST_KEYS:
            self._listed = ", ".join(
                {
                    str(key)
                    for (key,) in wanted.select(last_field.name).dropna().collect()
                }
            )
        if fits_broadcast_threshold(wanted.sparkSession, count * _BYTES_PER_HASH):
            self._hashes = F.broadcast(
                wanted.select(F.xxhash64(*wanted.columns).alias("_wanted"))
            )

    def apply(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Filter on ``keys``, whose types must match the columns of ``wanted``."""
        df = df.filter(F.col(keys[-1]).between(self._span[0], self._span[1]))
        if self._listed:
            df = df.filter(f"`{keys[-1]}` IN ({self._listed})")
        if self._hashes is None:
            return df
        return df.join(self._hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi")
