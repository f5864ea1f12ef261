"""Row-level validation and metrics for labels and predicted probabilities."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A binary classifier predicts the positive class above this probability.
DECISION_THRESHOLD = 0.5
# Probabilities are clipped this far from 0 and 1 to keep log loss finite.
PROBABILITY_CLIP = 1e-15
# Absolute tolerance when checking that a row's class probabilities sum to 1.
SUM_TOLERANCE = 1e-5


def is_probability(score: Column) -> Column:
    """Check that the score is in [0, 1]. NaN fails because Spark orders it above every number."""
    return score.between(0.0, 1.0)


def is_valid_binary(label: Column, score: Column) -> Column:
    """Check that the label is 0 or 1 and the score is a probability."""
    return label.isin(0, 1) & is_probability(score)


def is_valid_multiclass(label: Column, scores: Column, class_count: int) -> Column:
    """Check for a valid class index and one probability per class, summing to 1. Never returns null."""
    class_scores = [F.get(scores, i) for i in range(class_count)]
    checks = [
        label.between(0, class_count - 1),
        F.size(scores) == class_count,
        *map(is_probability, class_scores),
        F.abs(reduce(operator.add, class_scores) - 1) <= SUM_TOLERANCE,
    ]
    return F.coalesce(reduce(operator.and_, checks), F.lit(False))


def is_valid_multilabel(labels: Column, scores: Column, label_count: int) -> Column:
    """Check for exactly ``label_count`` binary labels, each with a probability."""
    checks = (
        is_valid_binary(F.get(labels, i), F.get(scores, i)) for i in range(label_count)
    )
    return reduce(
        operator.and_,
        checks,
        (F.size(labels) == label_count) & (F.size(scores) == label_count),
    )


def argmax_class(scores: Column) -> Column:
    """Return the zero-based index of the highest score, breaking ties by lowest index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def row_log_loss(probability: Column) -> Column:
    """Compute a row's log loss from the predicted probability of its true class."""
    return -F.log(
        F.least(
            F.greatest(probability, F.lit(PROBABILITY_CLIP)),
            F.lit(1 - PROBABILITY_CLIP),
        )
    )


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
