"""Missing-value checks and casts from raw columns to feature values."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def is_missing(field: StructField) -> Column:
    """Check for null, or NaN in a floating-point column. Strings such as ``''`` and ``'NaN'`` are not missing."""
    value = F.col(field.name)
    return (
        value.isNull() | F.isnan(value)
        if isinstance(field.dataType, (FloatType, DoubleType))
        else value.isNull()
    )


def all_not_null(col_names: Sequence[str]) -> Column:
    """Check that none of the columns is null."""
    return reduce(
        operator.and_,
        (F.col(col_name).isNotNull() for col_name in col_names),
        F.lit(True),
    )


def as_number(col_name: str) -> Column:
    """Cast a numeric or boolean column to double, replacing NaN with null."""
    return F.nanvl(F.col(col_name).cast("double"), F.lit(None).cast("double"))


def unless_infinite(col_name: str, result: Column) -> Column:
    """Return ``result``, failing the job on a row where column ``col_name`` is infinite."""
    is_infinite = F.abs(F.col(col_name).cast("double")) == float("inf")
    return F.when(
        is_infinite, F.raise_error(F.lit(f"feature {col_name} holds an infinite value"))
    ).otherwise(result)


def as_category(col_name: str) -> Column:
    """Cast a string or date column to string; dates are formatted like ``2021-01-01``."""
    return F.col(col_name).cast("string")
