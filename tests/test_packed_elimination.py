"""Test that backward feature elimination on a large table reuses its packed rows."""

from holdfast.models.importance import backward_elimination
from tests.test_packed_forests import FOREST, TARGET, spy_on_calls, packing, sample_rows


def test_elimination_bins_and_bootstraps_once_for_all_fits(spark, monkeypatch):
    df = sample_rows(spark)

    def run_elimination():
        return backward_elimination(
            df.filter("id % 4 > 0"), df.filter("id % 4 = 0"), TARGET, FOREST, 1
        ).collect()

    expected = run_elimination()
    binning_calls, bootstrap_calls = (
        spy_on_calls(monkeypatch, name)
        for name in ("find_thresholds", "bootstrap_counts")
    )
    with packing(spark):
        assert run_elimination() == expected
    assert (len(binning_calls), len(bootstrap_calls)) == (1, 1)
