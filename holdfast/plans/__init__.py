"""Customer retention jobs for a telecom company, built from the library's operators.

Each job takes a SparkSession and the directory containing the company's Parquet tables, and returns
a DataFrame. Jobs that write output also take ``work_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, ``sql/`` contains an equivalent
DuckDB query, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

_JOB_MODULES = (
    "training",
    "scoring",
    "lifecycle",
    "storage",
    "lookups",
    "features",
    "evaluation",
    "streams",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _JOB_MODULES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql(job_name: str) -> str:
    """Load a job's reference SQL query, which reads from views named after the tables."""
    return (
        files(__name__).joinpath("sql", f"{job_name}.sql").read_text(encoding="utf-8")
    )
