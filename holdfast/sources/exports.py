"""CSV files unloaded from a warehouse, read against a declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from holdfast.functions.parsing import parse_text
from holdfast.operators.joins import lookup_join
from holdfast.workspace import materialize, temporary_steps

# Matches a quoted field (embedded quotes escaped by doubling) or an unquoted field.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


@dataclass(frozen=True)
class ExportLoadResult:
    """The output of a load: typed rows, and quarantined lines with their source file, raw text and rejection reason."""

    accepted: DataFrame
    quarantined: DataFrame


def load_exports(
    spark: SparkSession,
    folder: str,
    schema: str,
    output_path: str,
    partition_schema: str = "",
    line_sep: str = "\n",
) -> ExportLoadResult:
    """Parse the files once and write accepted rows and quarantined lines to ``output_path``, partitioned by status.

    Each file's first line is its header, empty lines are skipped, and multiline records are not supported.
    A line is accepted only if it has the expected number of fields, each field is empty (null) or parses
    strictly as its declared type, and no ``not null`` field is empty. ``partition_schema`` declares the
    partition columns read from subdirectories such as ``file_id=7``.
    """
    line_schema = StructType.fromDDL(
        ", ".join(filter(None, ["line_text string", partition_schema]))
    )
    with temporary_steps(spark):
        lines_df = _drop_header_lines(
            spark.read.schema(line_schema).text(folder, lineSep=line_sep)
        )
        return _parse_and_store(
            lines_df, StructType.fromDDL(schema), line_schema.names[1:], output_path
        )


def _drop_header_lines(lines_df: DataFrame) -> DataFrame:
    """Drop headers and empty lines, and add the source ``file`` column.

    Large files are read in multiple splits, and the header is the first line of the first split.
    Line IDs are only stable within one scan, so they are materialized before being compared.
    """
    line_id = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    numbered_df = materialize(
        lines_df.withColumns({"file": F.col("_metadata.file_path"), "_number": line_id})
    )
    headers_df = materialize(
        numbered_df.groupBy("file").agg(F.min("_number").alias("_header"))
    )
    joined_df = lookup_join(numbered_df, ["file"], headers_df, ["file"])
    return joined_df.filter(
        ~F.col("_number").eqNullSafe(F.col("_header")) & (F.col("line_text") != "")
    )


def _parse_and_store(
    lines_df: DataFrame, schema: StructType, partition_cols: list[str], output_path: str
) -> ExportLoadResult:
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    parsed_df = lines_df.withColumn(
        "_text", F.from_csv("line_text", string_schema.toDDL(), {"escape": '"'})
    )
    raw_fields = F.col("_text")
    typed_df = parsed_df.withColumns(
        {
            field.name: parse_text(raw_fields[field.name], field.dataType)
            for field in schema
        }
    )

    line_pattern = (
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    rejection_reason = F.when(
        ~F.col("line_text").rlike(line_pattern), f"not {len(schema)} fields"
    )
    for field in schema:
        expects_value = (
            raw_fields[field.name].isNotNull() if field.nullable else F.lit(True)
        )
        rejection_reason = rejection_reason.when(
            expects_value & F.col(field.name).isNull(), f"bad {field.name}"
        )
    is_rejected = F.col("problem").isNotNull()
    validated_df = typed_df.withColumn("problem", rejection_reason).select(
        *partition_cols,
        *(F.when(~is_rejected, F.col(name)).alias(name) for name in schema.names),
        *(
            F.when(is_rejected, F.col(name)).alias(name)
            for name in ("file", "line_text", "problem")
        ),
        F.when(is_rejected, "quarantined").otherwise("accepted").alias("status"),
    )
    validated_df.write.partitionBy("status").parquet(output_path)
    output_df = lines_df.sparkSession.read.schema(validated_df.schema).parquet(
        output_path
    )
    return ExportLoadResult(
        output_df.filter(F.col("status") == "accepted").select(
            *partition_cols, *schema.names
        ),
        output_df.filter(F.col("status") == "quarantined").select(
            *partition_cols, "file", "line_text", "problem"
        ),
    )
