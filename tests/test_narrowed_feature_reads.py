"""Test that feature lookups and extensions prune stored versions that cannot affect the result."""

import pytest

from holdfast.operators import lookups
from holdfast.operators.feature_tables import FeatureTable
from holdfast.operators.lookups import Lookup, add_features


@pytest.mark.parametrize(
    ("time", "most_versions"), [("30L", 6), ("nullif(20 + id % 4, 23)", 6 + 2 * 12)]
)
def test_lookups_prune_versions_by_time_range_before_shuffle(
    spark, as_if_large, monkeypatch, time, most_versions
):
    readings_df = spark.range(600).selectExpr(
        "nullif(id % 6, 5) AS key",
        "nullif(id DIV 12, 3) AS at",
        "hash(id) AS load",
        "nullif(id % 7, 0) AS value",
    )
    tables = {
        "feed": FeatureTable(
            "feed",
            readings_df.filter("key IS DISTINCT FROM 2 OR at > 21"),
            "key",
            "at",
            ["load"],
        )
    }
    requests_df = spark.range(28).selectExpr(
        "id", "nullif(id % 7, 6) AS key", f"{time} AS asked"
    )

    def run_lookup(few_rows):
        return sorted(
            add_features(
                requests_df, [Lookup("feed", "key", "asked")], tables, True, few_rows
            ).collect()
        )

    expected = run_lookup(few_rows=False)
    shuffled_counts = []
    original_join = lookups.as_of_join

    def counting_join(df, keys, time, histories):
        shuffled_counts.extend(history.rows.count() for history in histories.values())
        return original_join(df, keys, time, histories)

    monkeypatch.setattr(lookups, "as_of_join", counting_join)
    monkeypatch.setattr(lookups, "_FEWEST_ROWS_TO_SPAN", 0)
    assert run_lookup(few_rows=True) == expected
    assert sum(shuffled_counts) <= most_versions
