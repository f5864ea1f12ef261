"""Read and write Parquet, ORC, JSON and CSV directories with options that round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.literals import MICROSECOND_FORMATS
from holdfast.sources.files import Folder

FILE_FORMATS = ("parquet", "orc", "json", "csv")

_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    "json": MICROSECOND_FORMATS,
    "csv": {
        **MICROSECOND_FORMATS,
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV files cannot be split across tasks, so keep them small.
        "maxRecordsPerFile": 1_000_000,
    },
}


def overwrite_folder(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite a directory with ``df`` and return a DataFrame that reads the written data.

    Data is written to a sibling staging directory first, so a failure leaves the previous output intact.
    On success the previous output is kept as a sibling backup named ``_replaced-<name>-<id>``. Only the
    output of an earlier Spark write is ever moved. Formats other than the four built-in ones use
    their connector's overwrite mode.
    """
    spark = df.sparkSession
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS.get(file_format, {}))
    if file_format not in FILE_FORMATS:
        writer.mode("overwrite").save(path)
        return read_folder(spark, path, file_format, df.schema)

    target = Folder(spark, path).absolute()
    if target.is_file() or not all(name.startswith("part-") for name in target.names()):
        raise FileExistsError(
            f"{path} holds files that are not the output of an earlier write"
        )
    parent_path, _, name = target.path.rpartition("/")
    parent = Folder(spark, parent_path)
    staging_dir = parent.draft()
    with staging_dir.removed_on_failure():
        writer.save(staging_dir.path)
    backup_name = f"_replaced-{name}-{uuid.uuid4().hex}"
    if target.exists():
        parent.publish(target, backup_name)
    try:
        parent.publish(staging_dir, name)
    finally:
        if not target.exists() and (parent / backup_name).exists():
            parent.publish(parent / backup_name, name)
    spark.catalog.refreshByPath(path)
    return read_folder(spark, path, file_format, df.schema)


def read_folder(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a directory. CSV and JSON require a schema, since inference costs a scan and loses types."""
    if schema is None and file_format in ("csv", "json"):
        raise ValueError(f"{file_format} files need a declared schema")
    options = {}
    if file_format == "csv":
        # With a nullValue that never matches, an unquoted empty field is null and a quoted one is an empty string.
        options = {
            **_CSV_DIALECT,
            "multiLine": True,
            "nullValue": uuid.uuid4().hex,
            "mode": "FAILFAST",
        }
    elif file_format == "json":
        options = {"mode": "FAILFAST"}
    return spark.read.load(path, file_format, schema, **options)


def check_storage(
    spark: SparkSession, path: str, file_format: str = "parquet", row_count: int = 1_000
) -> int:
    """Smoke-test cluster storage: write ids to a new subdirectory, overwrite it, and verify the row count."""
    probe_path = f"{path}/probe-{uuid.uuid4().hex}"
    ids_df = spark.range(row_count)
    overwrite_folder(ids_df, probe_path, file_format)
    actual_count = overwrite_folder(ids_df, probe_path, file_format).count()
    if actual_count != row_count:
        raise RuntimeError(
            f"wrote {row_count} rows to {probe_path} but read {actual_count}"
        )
    return actual_count
