"""Check that medians of large tables are exact even though only values near the median are ranked."""

import pytest
from pyspark.sql import functions as F

from holdfast.operators import preparation
from holdfast.operators.preparation import Median, learn_medians

ROW_COUNT = 200_000
EXPECTED_MEDIANS = {
    "x": Median(ROW_COUNT, 99_999.5),
    "flag": Median(ROW_COUNT, 0.5),
    "rare": Median(1, 3.0),
    "empty": Median(),
}


@pytest.fixture
def rows(spark):
    columns = (
        "id AS x",
        "id % 2 = 0 AS flag",
        "if(id = 7, 3, double('NaN')) AS rare",
        "double(NULL) AS empty",
    )
    return spark.range(ROW_COUNT).selectExpr(*columns)


def test_ranks_only_values_near_median(rows, monkeypatch):
    ranked_counts = []
    original_running_totals = preparation.running_totals

    def running_totals_spy(df, *args, **kwargs):
        ranked_counts.append(df.count())
        return original_running_totals(df, *args, **kwargs)

    monkeypatch.setattr(preparation, "running_totals", running_totals_spy)
    assert learn_medians(rows, rows.columns, ROW_COUNT) == EXPECTED_MEDIANS
    assert sum(ranked_counts) < ROW_COUNT / 10


def test_biased_sample_does_not_change_medians(rows, monkeypatch):
    estimate_bounds = preparation._near_middle
    monkeypatch.setattr(
        preparation,
        "_near_middle",
        lambda sample, columns: estimate_bounds(sample.limit(50), columns),
    )
    assert learn_medians(rows, rows.columns, ROW_COUNT) == EXPECTED_MEDIANS


def test_rejects_infinite_value_far_from_median(rows):
    with pytest.raises(Exception, match="feature x holds an infinite value"):
        learn_medians(
            rows.withColumn("x", F.expr("if(x = 9, double('inf'), x)")),
            ["x"],
            ROW_COUNT,
        )
