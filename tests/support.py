"""Helpers for comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.sources.files import Folder
from holdfast.workspace import shared_folder


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def leaving_no_intermediates(spark):
    intermediates = Folder(spark, f"{shared_folder(spark)}/holdfast")
    names_before = intermediates.names()
    yield
    assert intermediates.names() == names_before, set(intermediates.names()) ^ set(
        names_before
    )


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query against a directory of Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(query).to_arrow_table()


def arrow_to_tuples(table):
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(df, expected):
    """Assert that rows match in any order. Floats are compared with a tolerance, and NaN is distinct from null."""
    actual, expected = (
        sorted(rows, key=_sort_key)
        for rows in (arrow_to_tuples(df.toArrow()), expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, data_dir, query):
    expected = run_duckdb_query(data_dir, query)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ], schema.simpleString()
    assert_rows(df, arrow_to_tuples(expected))


def pairwise_auc(labels, scores):
    """Compute AUC by brute force over all positive-negative pairs."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores, dtype=float)
    if labels.all() or not labels.any():
        return None
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def embedded_warehouse(df, db_name):
    """Write ``df`` to the ``facts`` table of an in-memory Derby database in Spark's JVM and return its JDBC URL."""
    df.sparkSession._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    df.write.jdbc(f"jdbc:derby:memory:{db_name};create=true", "facts")
    return f"jdbc:derby:memory:{db_name}"


def delete_last_checkpoint_commit(work_dir):
    """Simulate a stream crashing after writing a batch's output but before committing it to the checkpoint."""
    (commits_dir,) = Path(work_dir).rglob("checkpoint/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(found, wanted):
    if isinstance(found, dict):
        found = tuple(found.values())
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isnan(found)
            and math.isnan(wanted)
            or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
        )
    return found == wanted


def _sort_key(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return "|".join(map(_sort_key, value))
    return f"{value:.8g}" if isinstance(value, float) else str(value)
