"""Score requests with a registered model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from holdfast.models.store import STAGING, ModelStore
from holdfast.operators.columns import require_columns
from holdfast.operators.lookups import Lookup, add_features
from holdfast.sources.feature_store import FeatureStore
from holdfast.sources.formats import overwrite_folder
from holdfast.workspace import materialize, temporary_steps


@dataclass(frozen=True)
class ScoringSettings:
    """The model to use and the columns to return. Features, lookup tables and join keys come from the model.

    Attributes:
        keys: The columns that identify a request. Requests with the same key must be exact duplicates.
        time: The request timestamp column, if its name differs from the one used in training.
        carry: Passthrough columns from the requests or the model's feature tables to return with each prediction.
    """

    store: str
    model_name: str
    keys: Sequence[str]
    stage: str = STAGING
    time: str | None = None
    carry: Sequence[str] = ()


class Scorer:
    """Score requests with the model version in the configured stage, loaded once at initialization."""

    def __init__(self, spark: SparkSession, settings: ScoringSettings):
        self.settings = settings
        self.version, self.model = ModelStore(spark, settings.store).load(
            settings.model_name, settings.stage
        )
        feature_store = (
            FeatureStore(spark, self.model.feature_database)
            if self.model.lookups
            else {}
        )
        self.tables = {
            lookup.table: feature_store[lookup.table] for lookup in self.model.lookups
        }
        self.lookups = [self._at_scoring_time(lookup) for lookup in self.model.lookups]

    def inputs(self, requests_df: DataFrame) -> DataFrame:
        """Select only the columns required for scoring, so that no others are read or shuffled."""
        settings, lookups = self.settings, self.lookups
        require_columns(requests_df.schema, settings.keys)
        lookup_cols = {name for lookup in lookups for name in lookup.columns}
        required_cols = {
            *settings.keys,
            *settings.carry,
            *self.model.features,
        } - lookup_cols
        required_cols |= {
            name for lookup in lookups for name in (*lookup.keys, lookup.time)
        }
        return requests_df.select(
            *(name for name in requests_df.columns if name in required_cols)
        )

    def output_schema(self, request_schema: StructType) -> StructType:
        """Return the prediction schema for the given request schema."""
        schemas = [
            *(table.rows.schema for table in self.tables.values()),
            request_schema,
        ]
        merged_schema = StructType(
            list({field.name: field for schema in schemas for field in schema}.values())
        )
        passthrough_cols = [*self.settings.keys, *self.settings.carry]
        require_columns(merged_schema, passthrough_cols)
        output = StructType([merged_schema[name] for name in passthrough_cols]).add(
            "model_version", IntegerType()
        )
        if len(self.model.classes) == 2:
            output.add("probability", DoubleType())
        else:
            output.add("probabilities", ArrayType(DoubleType()))
        return output.add("prediction", self.model.schema[self.model.label].dataType)

    def predict(self, input_df: DataFrame) -> DataFrame:
        """Return one prediction per input row, with the model version. Lookups scan the input more than once."""
        scored_df = self.model.score(
            add_features(input_df, self.lookups, self.tables, few_rows=True)
        )
        versioned_df = scored_df.withColumn(
            "model_version", F.lit(self.version.version)
        )
        return versioned_df.select(*self.output_schema(input_df.schema).names)

    def _at_scoring_time(self, lookup: Lookup) -> Lookup:
        """Adapt a training lookup to join as of the request timestamp and include its table's passthrough columns."""
        table = self.tables[lookup.table]
        passthrough_cols = [
            name
            for name in self.settings.carry
            if name in table.rows.columns and name not in table.primary_keys
        ]
        time_col = (self.settings.time or lookup.time) if table.timestamp_key else None
        return replace(
            lookup,
            time=time_col,
            columns=list(dict.fromkeys([*lookup.outputs(table), *passthrough_cols])),
        )


def score_table(
    requests_df: DataFrame, settings: ScoringSettings, output_path: str
) -> DataFrame:
    """Deduplicate and score requests, overwrite the table at ``output_path`` with the predictions, and return it."""
    scorer = Scorer(requests_df.sparkSession, settings)
    input_df = scorer.inputs(requests_df).distinct()
    with temporary_steps(requests_df.sparkSession):
        return overwrite_folder(
            scorer.predict(materialize(input_df) if scorer.lookups else input_df),
            output_path,
        )
