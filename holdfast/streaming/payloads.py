"""Parse the JSON payloads of broker records against a schema and quarantine invalid records."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.parsing import (
    json_field,
    json_field_is_present,
    read_json_object,
)
from holdfast.functions.reshape import union_by_name
from holdfast.sources.batch_tables import AppendTable
from holdfast.sources.files import Folder
from holdfast.streaming.job import StreamJob
from holdfast.workspace import cached

# Sort columns that define the send order of a topic's records.
SEND_ORDER = ("record_ts", "partition_no", "record_offset")

_POSITION_SCHEMA = "record_ts timestamp_ntz, partition_no int, record_offset bigint"


@dataclass(frozen=True)
class Payload:
    """A topic and the DDL schema of its JSON payloads, in which ``not null`` marks required fields.

    A payload is valid if it is exactly one UTF-8 JSON object in which every field is absent, null
    or of its declared type, and all required fields are non-null. Unknown fields are ignored.
    """

    topic: str
    fields: str

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.fields)

    @property
    def row_schema(self) -> StructType:
        """The output schema of ``valid_rows``."""
        return StructType(
            [*StructType.fromDDL(_POSITION_SCHEMA), *self.schema.toNullable()]
        )

    def valid_rows(self, parsed_df: DataFrame) -> DataFrame:
        """Select the position and payload columns of this topic's valid records from the output of ``parse``."""
        valid_df = parsed_df.filter(
            (F.col("topic") == self.topic) & F.col("problem").isNull()
        )
        return valid_df.select(*self.row_schema.names)

    def parse(self, records_df: DataFrame) -> DataFrame:
        """Parse this topic's records into typed columns. Invalid records get a ``problem`` and keep their raw bytes."""
        text = F.try_validate_utf8(F.col("record_value").cast("string"))
        raw = F.col("_raw")
        error = F.when(raw.isNull(), "not a JSON object of the declared types")
        for field in self.schema:
            expects_value = (
                json_field_is_present(raw[field.name], field.dataType)
                if field.nullable
                else F.lit(True)
            )
            error = error.when(
                F.col(field.name).isNull() & expects_value, f"bad {field.name}"
            )
        invalid_payload = F.when(
            F.col("problem").isNotNull(), F.col("record_value")
        ).alias("record_value")
        return (
            records_df.filter(F.col("topic") == self.topic)
            .withColumn("_text", text)
            .withColumn("_raw", read_json_object(F.col("_text"), self.schema))
            .withColumns(
                {
                    field.name: json_field(raw[field.name], field.dataType)
                    for field in self.schema
                }
            )
            .withColumn("problem", error)
            .select("topic", *self.row_schema.names, "problem", invalid_payload)
        )


class PayloadJob(StreamJob):
    """Base job for typed payloads. Invalid records go to ``quarantine`` with their offset, error and raw bytes."""

    def __init__(self, folder: Folder, *payloads: Payload):
        super().__init__(folder)
        fields = {
            (field.name, field.dataType)
            for payload in payloads
            for field in payload.schema
        }
        if len(fields) > len({name for name, _ in fields}):
            raise ValueError(
                "payloads of one job may share a field name only if they agree on its type"
            )
        self.payloads = payloads
        schema = (
            f"topic string, {_POSITION_SCHEMA}, problem string, record_value binary"
        )
        self.quarantine = AppendTable(folder / "quarantine", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return union_by_name([payload.parse(stream_df) for payload in self.payloads])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            self.quarantine.append(
                batch_id, parsed_df.filter(F.col("problem").isNotNull())
            )
            self.store_valid(parsed_df, batch_id)

    @abstractmethod
    def store_valid(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of parsed records. Use ``Payload.valid_rows`` to select a topic's valid rows."""
