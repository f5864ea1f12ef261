"""Select columns and rows for a model, and classify features by data type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, StructType

from holdfast.functions.missing import is_missing


@dataclass(frozen=True)
class PrepSettings:
    """The columns to select, and whether to drop rows in which any of them is null or NaN."""

    columns: Sequence[str]
    drop_missing: bool = True


@dataclass(frozen=True)
class FeatureRoles:
    """Numeric features to impute and categorical features to one-hot encode, each in input order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(cls, schema: StructType, feature_cols: Sequence[str]) -> FeatureRoles:
        """Classify features by data type alone, rejecting timestamp, binary and nested columns."""
        require_columns(schema, feature_cols)
        dtypes = {name: schema[name].dataType for name in feature_cols}
        numeric = tuple(
            name
            for name, dtype in dtypes.items()
            if isinstance(dtype, (NumericType, BooleanType))
        )
        categorical = tuple(
            name
            for name, dtype in dtypes.items()
            if isinstance(dtype, (StringType, DateType))
        )
        unsupported = {
            name: dtype.simpleString()
            for name, dtype in dtypes.items()
            if name not in numeric + categorical
        }
        if unsupported:
            raise TypeError(f"these columns cannot be features: {unsupported}")
        return cls(numeric, categorical)


def require_columns(
    schema: StructType, required_cols: Sequence[str], source_name: str = "the input"
) -> None:
    missing_cols = [name for name in required_cols if name not in schema.names]
    if missing_cols:
        raise ValueError(f"{source_name} lacks the columns {missing_cols}")


def feature_columns(
    schema: StructType, label_col: str, ignore: Sequence[str] = ()
) -> list[str]:
    """Return all columns except the label and those in ``ignore``, such as keys, timestamps and other labels."""
    require_columns(schema, [label_col, *ignore])
    return [name for name in schema.names if name != label_col and name not in ignore]


def prepare(df: DataFrame, settings: PrepSettings) -> DataFrame:
    """Select the configured columns and, if ``drop_missing`` is set, drop rows with a missing value in any of them."""
    require_columns(df.schema, settings.columns)
    selected_df = df.select(*settings.columns)
    if settings.drop_missing:
        for field in selected_df.schema:
            selected_df = selected_df.filter(~is_missing(field))
    return selected_df


def filter_labelled_rows(
    df: DataFrame, label_col: str, classes: Sequence | None = None
) -> DataFrame:
    """Drop rows whose label is missing or, if ``classes`` is given, not one of them."""
    require_columns(df.schema, [label_col])
    return df.filter(
        F.col(label_col).isin(*classes)
        if classes
        else ~is_missing(df.schema[label_col])
    )


def limit_by_key_order(df: DataFrame, keys: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows in key order. Each task keeps only its top rows, avoiding a full sort."""
    return df.orderBy(*keys).limit(limit)
