"""Synthetic documents for tests."""

import random
import re

import tokenizers
from pyspark.sql import functions as F

from holdfast.llm.documents import WORD_PATTERN
from holdfast.llm.jobs import vocabulary_path
from holdfast.workspace import small_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "a anchor block component count cut document hash host ids length name piece score shard spans term".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's  two spaces,\n\n a\ttab and 12345 digits ",
    "naïve ΟΔΟΣ Ελλάδα 中文 文本 🙂👍🏽 é ́x  nbsp em 　 \x00nul \x1c\x85",
    "<|endoftext|> is only text here",
    "a" * 5_000,
]


def prose(seed, word_count, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(word_count))


def split(text):
    return re.findall(WORD_PATTERN, text or "")


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Create a DataFrame of (doc_id, text) rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        small_table(spark, list(rows), "doc_id long, text string")
    )


def edge_case_rows():
    """Return rows with edge-case texts, a very long text, a null id, duplicates, and conflicting texts for one id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose("long", 60_000)], start=-2))
    return [
        *rows,
        (None, "no id"),
        (100, "twice"),
        (100, "twice"),
        (101, "lesser"),
        (101, None),
        (101, "more"),
    ]


def texts_by_id(rows):
    """Map each non-null id to its lexicographically greatest text, treating null text as empty."""
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    return dict(sorted_rows)


def reference_encoder(filename):
    """Return a function that encodes text to token ids using the tokenizers library directly."""
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(filename))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
