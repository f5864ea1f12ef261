"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good examples and one on bad. Texts are compressed in short chunks so that
the dictionary has the same effect throughout a text. Given a chunk's compressed sizes g and b, the
relative difference is (b - g) / (b + g). Logistic regression calibrates its mean into a probability, using the
compression ratio without a dictionary as a second feature: repetitive text compresses well without either
dictionary, so its difference is less informative. Calibration uses out-of-fold features to avoid leakage.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import texts, sanitize_text
from holdfast.llm.runtime import batch_column, lengths_to_offsets
from holdfast.workspace import cached, small_table

_COMPRESSION_LEVEL = 3
_PIECE_BYTES = 512
# Short segments fill a dictionary with a class's vocabulary rather than whole passages from a few examples.
_SEGMENT_BYTES, _MATCH_BYTES = 16, 6
_NUM_FOLDS = 4
# Scale of the arcsinh transform, which is roughly linear up to this value and logarithmic above it.
_TYPICAL_DIFFERENCE = 0.02
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for ``QualityModel``.

    Fitting samples whole texts by hash and collects at most ``examples`` texts and ``example_bytes`` bytes per class.
    Texts longer than ``longest_example`` bytes are excluded from training but scored as usual.
    """

    examples: int = 4_000
    example_bytes: int = 16 << 20
    longest_example: int = 256 << 10
    dictionary_bytes: int = 64 << 10


@dataclass(frozen=True)
class QualityModel:
    bad_dictionary: bytes
    good_dictionary: bytes
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> QualityModel:
        """Train on the documents whose ``doc_id`` has a ``quality`` of 0 (bad) or 1 (good) in ``labels``.

        Other labels, null ids and empty texts are ignored, and texts are deduplicated within each
        class. If either class has no examples, the model predicts a constant: the smoothed
        fraction of good examples, or 0.5 if there are no examples at all.
        """
        examples, is_good = _sample_examples(documents, labels, settings)
        if is_good.all() or not is_good.any():
            return cls(
                b"",
                b"",
                (float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))), 0.0, 0.0),
            )
        folds = np.array([zlib.crc32(text) % _NUM_FOLDS for text in examples])
        features = np.zeros((len(examples), 3))
        for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
            dictionaries = _train_dictionaries(
                examples[~held_out], is_good[~held_out], settings
            )
            features[held_out] = _extract_features(examples[held_out], *dictionaries)
        return cls(
            *_train_dictionaries(examples, is_good, settings),
            _calibrate(features, is_good),
        )

    def score(self, text: str | Column = "text") -> Column:
        """Return a column with the probability that the full text is good. Nulls are scored as empty text.

        Scoring needs no shuffle, and a filter on the score is not pushed below a repartition meant to spread the work.
        """

        def score_batch(batch: pa.Array) -> np.ndarray:
            features = _extract_features(
                batch.to_numpy(zero_copy_only=False),
                self.bad_dictionary,
                self.good_dictionary,
            )
            return _sigmoid((features * self.weights).sum(axis=1))

        return batch_column(
            score_batch, "double", sanitize_text(text).cast("binary"), once=True
        )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Sample training examples by hash and size, so that only the sampled texts are shuffled and collected."""
    hashed = texts(documents).withColumn("hash", F.xxhash64("text"))
    sizes = hashed.select("doc_id", "hash", F.octet_length("text").alias("size"))
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", (F.col("quality") == 1).alias("is_good")
    )
    labelled = sizes.filter(F.col("size").between(1, settings.longest_example)).join(
        valid_labels, "doc_id"
    )
    sample = []
    with cached(
        labelled.select("hash", "is_good", "size").distinct()
    ) as distinct_examples:
        for class_filter in (~F.col("is_good"), F.col("is_good")):
            candidates = (
                distinct_examples.filter(class_filter)
                .orderBy("hash", "size")
                .take(settings.examples)
            )
            sample += candidates[
                : np.searchsorted(
                    np.cumsum([row.size for row in candidates]),
                    settings.example_bytes,
                    "right",
                )
            ]
    sample_hashes = F.broadcast(
        small_table(documents.sparkSession, sample, "hash long")
    )
    text_by_hash = dict(
        hashed.join(sample_hashes, "hash", "left_semi")
        .groupBy("hash")
        .agg(F.min("text"))
        .collect()
    )
    sample.sort()
    examples = np.array([text_by_hash[row.hash].encode() for row in sample], object)
    return examples, np.array([row.is_good for row in sample], bool)


def _train_dictionaries(
    examples: np.ndarray, is_good: np.ndarray, settings: QualitySettings
) -> list[bytes]:
    """Train the bad and good dictionaries on deduplicated lines. Lines found in both classes count only as good."""
    bad_lines, good_lines = (
        dict.fromkeys(b"\n".join(examples[mask]).split(b"\n"))
        for mask in (~is_good, is_good)
    )
    bad_only_lines = [line for line in bad_lines if line not in good_lines]
    return [
        _train_dictionary(b"\n".join(lines), settings.dictionary_bytes)
        for lines in (bad_only_lines, good_lines)
    ]


def _train_dictionary(text: bytes, size: int) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            size,
            _pieces(text),
            k=_SEGMENT_BYTES,
            d=_MATCH_BYTES,
            level=_COMPRESSION_LEVEL,
        )
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using the raw text as the dictionary.
        return text[-size:]
    return dictionary.as_bytes()


def _pieces(text: bytes) -> list[bytes]:
    """Split a text into chunks of near-equal length. An empty text yields one empty chunk."""
    num_chunks = max(1, -(-len(text) // _PIECE_BYTES))
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _extract_features(batch: Sequence[bytes], *dictionaries: bytes) -> np.ndarray:
    """Return each text's features, averaged over its chunks.

    The features are an intercept, the arcsinh-scaled size difference, and the log compression ratio without a dictionary.
    """
    chunks_per_text = list(map(_pieces, batch))
    chunks = [chunk for text_chunks in chunks_per_text for chunk in text_chunks]
    counts = np.array(list(map(len, chunks_per_text)))
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in (*dictionaries, b"")
    ]
    bad_sizes, good_sizes, no_dict_sizes = (
        np.array([len(compressor.compress(chunk)) for chunk in chunks])
        for compressor in compressors
    )
    uncompressed_sizes = np.array(list(map(len, chunks))) + len(
        compressors[-1].compress(b"")
    )
    difference = np.arcsinh(
        (bad_sizes - good_sizes) / (bad_sizes + good_sizes) / _TYPICAL_DIFFERENCE
    )
    chunk_features = np.column_stack(
        [np.ones(len(chunks)), difference, np.log(no_dict_sizes / uncompressed_sizes)]
    )
    return (
        np.add.reduceat(chunk_features, lengths_to_offsets(counts)[:-1])
        / counts[:, None]
    )


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with Newton's method. A small ridge penalty keeps weights finite on separable data."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (is_good - probabilities) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
    return tuple(weights.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
