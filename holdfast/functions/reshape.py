"""Helpers for unpivoting columns and unioning DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record(**fields: object) -> Column:
    """Build a struct from named columns; plain values become literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator for ``select`` that emits one row per record, in a single pass over the input."""
    return F.inline(F.array(*(record(**fields) for fields in records)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
