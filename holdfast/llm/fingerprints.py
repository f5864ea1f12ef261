"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe, 2010), using only Spark SQL functions.

Two fingerprints match on a sample with probability sum(min) / sum(max) over their term weights,
which is the generalised Jaccard similarity.

For each term and sample, a hash defines a random grid with Gamma(2, 1) spacing over the log
weights. If z is the first grid point above the term's weight and c is another Gamma(2, 1) variate,
c / z is exponentially distributed with the weight as its rate, and the term with the minimum value
is selected. The value depends only on the term and its grid cell, so it identifies both. Each sample
is therefore a plain ``min``, which Spark partially aggregates before the shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from holdfast.functions.literals import literal_from_json
from holdfast.llm.documents import sanitize_text, split_words

NUM_SAMPLES = 64

_HEX_DIGITS = 4
# Samples are drawn in blocks, which keeps the generated code small enough for the JVM to compile.
_BLOCK_SIZE = 16
_SCALE_BITS = 9


def fingerprint_texts(
    df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of ``text``, using word counts as term weights.

    Null texts and texts without words share one fingerprint. Null keys are allowed. Rows with the same
    keys are merged using each word's maximum count, so duplicate rows do not affect the result.
    """
    key_aliases = [f"key{i}" for i in range(len(keys))]
    keyed = df.select(*keys, sanitize_text()).toDF(*key_aliases, "text")
    return fingerprint_terms(
        _word_counts(keyed, key_aliases), key_aliases, samples, seed
    ).toDF(*keys, "fingerprint")


def fingerprint_terms(
    terms: DataFrame, keys: Sequence[str], samples: int = NUM_SAMPLES, seed: int = 0
) -> DataFrame:
    """Group by ``keys`` and compute a ``fingerprint`` from ``term`` and ``weight`` (e.g. TF-IDF scores).

    A fingerprint has four hexadecimal digits per sample. Terms with non-positive or non-finite weights
    are ignored, and duplicate terms use their maximum weight.
    """
    if samples <= 0 or samples % _BLOCK_SIZE:
        raise ValueError(f"samples must be a positive multiple of {_BLOCK_SIZE}")
    key_aliases = [f"key{i}" for i in range(len(keys))]
    weight = F.col("weight").cast("double")
    weighted = terms.select(
        *keys,
        F.xxhash64("term", F.lit(seed)),
        F.when((weight > 0) & (weight < np.inf), weight),
    )
    blocks = (
        weighted.toDF(*key_aliases, "term", "weight")
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(samples // _BLOCK_SIZE - 1)))
        )
        .withColumn("stream", F.xxhash64("term", "block"))
    )
    scales = literal_from_json(
        json.dumps(_gamma_quantiles(1 << _SCALE_BITS)), ArrayType(DoubleType())
    )
    sample_mins = [
        F.min(_draw_sample(F.xxhash64(F.col("stream").bitwiseXOR(i)), scales))
        for i in range(_BLOCK_SIZE)
    ]
    digits = F.transform(
        "winners",
        lambda value: F.lpad(
            F.hex(_extract_bits(F.xxhash64(value), 0, 16)), _HEX_DIGITS, "0"
        ),
    )
    return (
        blocks.groupBy(*key_aliases, "block")
        .agg(F.array(*sample_mins).alias("winners"))
        .groupBy(*key_aliases)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("block", F.array_join(digits, "").alias("digits"))
                )
            ).alias("blocks")
        )
        .select(*key_aliases, F.lower(F.array_join("blocks.digits", "")))
        .toDF(*keys, "fingerprint")
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching samples, or null if either input is null. Both must use the same settings."""
    # Cast to binary for constant-time slicing; slicing a string scans from its start.
    first, second, width = (
        first.cast("binary"),
        second.cast("binary"),
        F.lit(_HEX_DIGITS),
    )
    starts = F.sequence(F.lit(1), F.length(first), width)
    matches = F.filter(
        starts, lambda pos: first.substr(pos, width) == second.substr(pos, width)
    )
    return F.array_size(matches) * width / F.length(second)


def _word_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count words per row by run-length encoding the sorted word hashes, which avoids a shuffle."""
    hashes = F.col("hashes")
    boundaries = F.col("edges")

    def is_boundary(pos: Column) -> Column:
        return ~F.get(hashes, pos).eqNullSafe(F.get(hashes, pos - 1))

    def encode_run(start: Column, index: Column) -> Column:
        return F.struct(
            F.get(hashes, start).alias("term"),
            (F.get(boundaries, index + 1) - start).alias("weight"),
        )

    return (
        df.withColumn(
            "hashes",
            F.sort_array(
                F.transform(split_words(F.col("text")), lambda word: F.xxhash64(word))
            ),
        )
        .withColumn(
            "edges", F.filter(F.sequence(F.lit(0), F.size(hashes)), is_boundary)
        )
        .select(*keys, F.transform(boundaries, encode_run).alias("runs"))
        .select(*keys, F.inline_outer("runs"))
    )


def _draw_sample(random_bits: Column, scales: Column) -> Column:
    """Compute c / z for one sample from 64 random bits.

    For uniform u and v, the cell [v, 1 / u) has a Gamma(2, 1) width on the log scale, and weight 1
    lies uniformly within it. Most word counts fall into that cell, in which case the logarithm is skipped.
    """
    weight = F.col("weight")
    u = (_extract_bits(random_bits, 0, 31) + 0.5) * 2.0**-31
    v = (_extract_bits(random_bits, 31, 24) + 0.5) * 2.0**-24
    cell = F.floor(F.log(weight / v) / -F.log(u * v))
    inverse_z = F.when((v <= weight) & (u * weight < 1), u).otherwise(
        u * F.pow(u * v, cell)
    )
    return (
        F.get(scales, _extract_bits(random_bits, 55, _SCALE_BITS).cast("int"))
        * inverse_z
    )


def _extract_bits(value: Column, offset: int, num_bits: int) -> Column:
    return F.shiftright(value, offset).bitwiseAND((1 << num_bits) - 1)


def _gamma_quantiles(count: int) -> list[float]:
    """Compute the medians of ``count`` equal-probability bins of Gamma(2, 1) using Newton's method."""
    target = -np.log((np.arange(count) + 0.5) / count)
    values = target + 1
    for _ in range(30):
        values -= (values - np.log1p(values) - target) * (1 + values) / values
    return values.round(6).tolist()
