"""Test that cross-validation folds of a large table share bootstrap counts but no state learned from the data."""

from holdfast.models.validation import cross_validate
from tests.test_packed_forests import FOREST, TARGET, spy_on_calls, packing, sample_rows


def test_cross_validation_bootstraps_once_and_bins_per_fold(spark, monkeypatch):
    def run_cross_validation():
        return cross_validate(
            sample_rows(spark), TARGET, FOREST, folds=3, seed=1
        ).collect()

    expected = run_cross_validation()
    binning_calls, bootstrap_calls = (
        spy_on_calls(monkeypatch, name)
        for name in ("find_thresholds", "bootstrap_counts")
    )
    with packing(spark):
        assert run_cross_validation() == expected
    assert (len(binning_calls), len(bootstrap_calls)) == (3, 1)
