"""Helpers for embedding small results from one job as literals in the next job's query plan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from holdfast.functions.reshape import record

# Spark's text formats truncate timestamps to milliseconds by default.
MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_lossless_json(value: Column) -> Column:
    """Serialize a struct or array for ``literal_from_json``. Python objects would lose types and shift timestamps."""
    return F.to_json(value, MICROSECOND_FORMATS)


def literal_from_json(json_str: str, schema: ArrayType | StructType) -> Column:
    """Build a literal from JSON, which Spark parses once at planning time."""
    return F.from_json(F.lit(json_str), schema, MICROSECOND_FORMATS)


def aggregate_to_literal(df: DataFrame, **aggregates: Column) -> Column:
    """Eagerly compute named aggregates and return them as a struct literal, allowing predicate pushdown."""
    summary_df = df.agg(record(**aggregates).alias("summary"))
    (json_str,) = summary_df.select(to_lossless_json(F.col("summary"))).first()
    return literal_from_json(json_str, summary_df.schema["summary"].dataType)


def literal_map(mapping: Mapping) -> Column:
    """Convert a small dictionary to a map literal that can be indexed by a column."""
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
