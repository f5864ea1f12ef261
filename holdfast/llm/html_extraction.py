"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

A host's pages are concatenated into a stream of words, with a token for each block's layout slot.
A suffix array finds long substrings shared by distinct pages. Repetition alone does not imply
boilerplate, since articles are copied and quoted. A block covered by repeats is dropped if its slot
contains mostly covered text on that host, or if it appears on nearly every page. Unique text is kept
unless the markup flags it as boilerplate, as with user comments, which repetition cannot detect.

Each host is partitioned into bounded-size shards, each with its own suffix array. Page counts per token
window, total page counts, and token counts per slot are aggregated by host before blocks are classified.
The number of partitions scales with the input size in bytes.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.documents import (
    repartition_if_single_file,
    estimate_num_partitions,
    sanitize_text,
)
from holdfast.llm.html_pages import Page, read_page
from holdfast.llm.html_repeats import TokenStream
from holdfast.llm.runtime import (
    to_binary_array,
    buffers,
    map_batches,
    map_partitions,
    run_starts,
    steps,
)
from holdfast.operators.joins import lookup_join
from holdfast.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
# Even an empty page consumes task memory.
_PAGE_OVERHEAD_BYTES = 256
# The window hashes are larger than the text itself, so they are shuffled in sequential passes.
_NUM_PASSES = 4
# Window counts are aggregated in hash buckets, with one bucket per this many shards of a host.
_SHARDS_PER_BUCKET = 16
_COMPRESSION_LEVEL = 6
_COVERED, _EVERYWHERE = 1, 2
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

_SHARD_KEYS = ["host", "shard"]
_SLOT_KEYS = ["host", "slot"]
# An entry is a page plus the IDs and URLs of its source rows. Each shard has one pack containing its distinct
# pages and their ``window_counts``; any additional packs contain duplicates of those pages.
_PACKS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shard": pa.int64(),
        "shards": pa.int64(),
        "distinct_pages": pa.int64(),
        "entries": pa.binary(),
        "counts": pa.binary(),
    }
)
_REPEATS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shard": pa.int64(),
        "names": pa.binary(),
        "counts": pa.binary(),
    }
)


@dataclass(frozen=True)
class ExtractionSettings:
    """Thresholds for boilerplate detection.

    A block is covered if at least a ``coverage`` fraction of its tokens is in repeats of ``repeat_tokens``
    or more tokens. It is ubiquitous if those repeats occur on at least a ``ubiquity`` fraction of the distinct
    pages and on at least ``fewest_pages`` pages. ``shard_bytes`` limits task memory and does not affect the result.
    """

    repeat_tokens: int = 6
    coverage: float = 0.8
    ubiquity: float = 0.9
    fewest_pages: int = 10
    shard_bytes: int = 2 << 20


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from ``html``, with blocks joined by newlines.

    Produces one output row per input row, regardless of ID. Null pages and pages without an article yield
    empty text. Pages with the same visible text are counted once, so duplicates never mark each other as
    boilerplate. Pages without a host are classified by markup only.
    """
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    df = df.withColumn("host", F.coalesce(host, F.md5("html")))
    size = F.sum(F.octet_length("html") + _PAGE_OVERHEAD_BYTES)
    with steps(pages.sparkSession) as scratch:
        host_sizes = scratch.table(df.groupBy("host").agg(size.alias("size")))
        num_partitions = estimate_num_partitions(
            pages, host_sizes.agg(F.sum("size")).first()[0] or 0
        )
        packs = materialize(
            _build_shard_packs(df, host_sizes, num_partitions, settings),
            **_SMALL_ROW_GROUP_OPTIONS,
        )
        distinct_packs = packs.where("distinct_pages > 0")
        host_pages = distinct_packs.groupBy("host").agg(
            F.sum("distinct_pages").alias("host_pages")
        )
        repeats_by_pass = [
            scratch.table(
                _find_repeated_windows(distinct_packs, wave, num_partitions, settings)
            )
            for wave in range(_NUM_PASSES)
        ]
        repeats = reduce(DataFrame.union, repeats_by_pass)
        # Join pages to repeats half at a time to avoid a second full copy of both on disk.
        shard_filters = (F.pmod(F.xxhash64(*_SHARD_KEYS), 2) == i for i in range(2))
        coverage_parts = (
            _compute_coverage(
                distinct_packs.where(cond),
                repeats.where(cond),
                host_pages,
                num_partitions,
                settings,
            )
            for cond in shard_filters
        )
        coverage = reduce(
            DataFrame.union,
            (
                scratch.table(part, **_SMALL_ROW_GROUP_OPTIONS)
                for part in coverage_parts
            ),
        )
        slots = coverage.select(
            *_SHARD_KEYS,
            F.inline(F.arrays_zip("slot", "covered_tokens", "unique_tokens")),
        )
        shard_flags = coverage.select(*_SHARD_KEYS, "marks").join(
            _find_template_slots(slots), _SHARD_KEYS, "left"
        )
        shard_flags = materialize(shard_flags, **_SMALL_ROW_GROUP_OPTIONS)
    return map_partitions(
        _join_shard_entries(packs, shard_flags, num_partitions),
        _extract_articles,
        "sources array<struct<page_id: long, url: string>>, text string",
    ).select(F.inline("sources"), "text")


def extract_main_text_local(
    htmls: Sequence[str], settings: ExtractionSettings = ExtractionSettings()
) -> list[str]:
    """Extract the main text of each page for a single host that fits in memory."""
    pages = list(map(cache(read_page), htmls))
    if not pages:
        return []
    distinct_pages = {page.content: page for page in pages}
    stream = TokenStream(list(distinct_pages.values()), settings.repeat_tokens)
    support = stream.own_support()
    covered_tokens, unique_tokens = _count_slot_tokens(stream, support, settings)
    is_template = covered_tokens > unique_tokens
    # The slot with the most unique text contains the articles, even on a host with many duplicates.
    if unique_tokens.any():
        is_template[unique_tokens.argmax()] = False
    template_slots = set(stream.slots[is_template].tolist())
    flags_by_page = dict(
        zip(
            distinct_pages,
            _compute_block_flags(stream, support, len(distinct_pages), settings),
        )
    )
    return [
        _extract_article(page, flags_by_page[page.content], template_slots)
        for page in pages
    ]


def _build_shard_packs(
    df: DataFrame,
    host_sizes: DataFrame,
    num_partitions: int,
    settings: ExtractionSettings,
) -> DataFrame:
    """Parse pages and shard them by content hash so that no page is counted in more than one shard."""
    large_hosts = host_sizes.select(
        "host", F.ceil(F.col("size") / settings.shard_bytes).alias("shards")
    ).where("shards > 1")
    df = lookup_join(
        repartition_if_single_file(df, "page_id"), ["host"], large_hosts, ["host"]
    ).fillna({"shards": 1})

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _pack_shard(batches, settings):
            yield pa.record_batch([[value] for value in row], _PACKS_SCHEMA)

    entries = map_batches(
        df, _parse_pages, "host string, shard long, shards long, entry binary"
    )
    return (
        entries.repartition(num_partitions, *_SHARD_KEYS)
        .groupBy(*_SHARD_KEYS)
        .applyInArrow(pack_batches, from_arrow_schema(_PACKS_SCHEMA))
    )


def _parse_pages(batch: pa.RecordBatch) -> list[tuple]:
    """Parse a batch, grouping rows with identical HTML into one entry so duplicates only shuffle their IDs and URLs."""
    sources_by_page = defaultdict(list)
    for host, num_shards, html, page_id, url in _rows(
        [batch], "host", "shards", "html", "page_id", "url"
    ):
        sources_by_page[host, num_shards, html].append((page_id, url))
    entries = []
    for (host, num_shards, html), sources in sources_by_page.items():
        page = read_page(html)
        entries.append(
            (
                host,
                _hash_page(page) % num_shards,
                num_shards,
                _serialize((page, sources)),
            )
        )
    return list(zip(*entries))


def _pack_shard(
    batches: Iterator[pa.RecordBatch], settings: ExtractionSettings
) -> Iterator[tuple]:
    """Pack a shard's entries. All duplicates of a page hash to one shard, so flush them early to limit memory use."""
    distinct_entries = {}
    duplicates = []
    buffered_bytes = 0
    for *key, serialized in _rows(batches, "host", "shard", "shards", "entry"):
        entry = _deserialize(serialized)
        if distinct_entries.setdefault(entry[0].content, entry) is not entry:
            duplicates.append(entry)
            buffered_bytes += zstandard.frame_content_size(serialized)
        if buffered_bytes > settings.shard_bytes:
            yield *key, 0, _serialize(duplicates), None
            duplicates, buffered_bytes = [], 0
    if duplicates:
        yield *key, 0, _serialize(duplicates), None
    entries = list(distinct_entries.values())
    yield *key, len(entries), _serialize(entries), _serialize(
        _stream(entries, settings).window_counts()
    )


def _find_repeated_windows(
    distinct_packs: DataFrame,
    wave: int,
    num_partitions: int,
    settings: ExtractionSettings,
) -> DataFrame:
    """For pass ``wave``, return each shard's hashes and page counts of windows found on multiple pages of the host."""
    windows = map_partitions(
        distinct_packs,
        partial(_partition_windows, wave=wave, settings=settings),
        "host string, shard long, bucket long, names binary, counts binary",
    )
    buckets = windows.repartition(num_partitions, "host", "bucket").groupBy(
        "host", "bucket"
    )
    return buckets.applyInArrow(_sum_bucket, from_arrow_schema(_REPEATS_SCHEMA))


def _partition_windows(
    batches: Iterator[pa.RecordBatch], wave: int, settings: ExtractionSettings
) -> Iterator[list]:
    for host, shard, num_shards, entries, counts in _rows(
        batches, "host", "shard", "shards", "entries", "counts"
    ):
        hashes, counts = _stream(
            _deserialize(entries), settings
        ).window_names(), _deserialize(counts)
        indices = np.flatnonzero(
            (counts > 0) & (hashes % np.uint64(_NUM_PASSES) == wave)
        )
        buckets = (
            hashes[indices]
            // np.uint64(_NUM_PASSES)
            % np.uint64(1 + num_shards // _SHARDS_PER_BUCKET)
        ).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        indices, buckets = indices[order], buckets[order]
        bucket_starts = np.flatnonzero(run_starts(buckets))
        columns = [
            to_binary_array(values[indices], np.append(bucket_starts, len(indices)))
            for values in (hashes, counts)
        ]
        yield [
            [host] * len(bucket_starts),
            [shard] * len(bucket_starts),
            buckets[bucket_starts],
            *columns,
        ]


def _sum_bucket(windows: pa.Table) -> pa.Table:
    data, offsets = buffers(windows["names"].combine_chunks())
    hashes = data.view(np.uint64)
    counts = buffers(windows["counts"].combine_chunks())[0].view(np.uint32)
    codes = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(codes, counts).astype(np.uint64)[codes]
    repeated = np.flatnonzero(totals > 1)
    row_offsets = np.searchsorted(repeated, offsets // hashes.itemsize)
    columns = [
        to_binary_array(values[repeated], row_offsets) for values in (hashes, totals)
    ]
    return pa.table(
        [windows["host"], windows["shard"], *columns], schema=_REPEATS_SCHEMA
    ).filter(np.diff(row_offsets) > 0)


def _compute_coverage(
    distinct_packs: DataFrame,
    repeats: DataFrame,
    host_pages: DataFrame,
    num_partitions: int,
    settings: ExtractionSettings,
) -> DataFrame:
    """Compute each shard's token counts per slot and block flags per page, so later steps need no tokens or repeats."""
    repeats = repeats.repartition(num_partitions, *_SHARD_KEYS)
    repeats = repeats.groupBy(*_SHARD_KEYS).agg(
        F.collect_list(F.struct("names", "counts")).alias("repeats")
    )
    shard_metadata = (
        distinct_packs.select(*_SHARD_KEYS)
        .join(host_pages, "host")
        .join(repeats.hint("merge"), _SHARD_KEYS, "left")
    )
    return map_partitions(
        _join_shard_entries(distinct_packs, shard_metadata, num_partitions),
        partial(_compute_shard_coverage, settings=settings),
        "host string, shard long, marks binary, "
        "slot array<long>, covered_tokens array<long>, unique_tokens array<long>",
    )


def _compute_shard_coverage(
    batches: Iterator[pa.RecordBatch], settings: ExtractionSettings
) -> Iterator[list]:
    for host, shard, serialized, repeats, host_pages in _rows(
        batches, *_SHARD_KEYS, "entries", "repeats", "host_pages"
    ):
        stream = _stream(entries := _deserialize(serialized), settings)
        support = _host_support(stream, repeats)
        flags_by_page = {
            _hash_page(page): flags
            for (page, _), flags in zip(
                entries, _compute_block_flags(stream, support, host_pages, settings)
            )
        }
        row = (
            host,
            shard,
            _serialize(flags_by_page),
            stream.slots,
            *_count_slot_tokens(stream, support, settings),
        )
        yield [[value] for value in row]


def _find_template_slots(slots: DataFrame) -> DataFrame:
    """Return each shard's slots that are mostly covered host-wide, excluding the slot with the most unique text."""
    totals = slots.groupBy(*_SLOT_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("covered_tokens", "unique_tokens"))
    )
    most_unique = F.min_by("slot", F.struct(-F.col("unique_tokens"), "slot"))
    article_slots = (
        totals.where("unique_tokens > 0").groupBy("host").agg(most_unique.alias("slot"))
    )
    template_slots = totals.where("covered_tokens > unique_tokens").join(
        article_slots, _SLOT_KEYS, "left_anti"
    )
    return (
        slots.join(template_slots, _SLOT_KEYS, "left_semi")
        .groupBy(*_SHARD_KEYS)
        .agg(F.collect_list("slot").alias("templates"))
    )


def _extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for entries, flags_by_page, template_slots in _rows(
        batches, "entries", "marks", "templates"
    ):
        pages, sources = zip(*_deserialize(entries))
        flags_by_page, template_slots = _deserialize(flags_by_page), set(
            template_slots or []
        )
        yield [
            sources,
            [
                _extract_article(page, flags_by_page[_hash_page(page)], template_slots)
                for page in pages
            ],
        ]


def _count_slot_tokens(
    stream: TokenStream, support: np.ndarray, settings: ExtractionSettings
) -> list[np.ndarray]:
    """Count the tokens in covered and uncovered blocks for each slot."""
    covered = stream.blocks_with(support >= 2, settings.coverage)
    return [stream.tokens_by_slot(covered), stream.tokens_by_slot(~covered)]


def _compute_block_flags(
    stream: TokenStream,
    support: np.ndarray,
    host_pages: int,
    settings: ExtractionSettings,
) -> list[bytes]:
    """Return one byte per block for each page, with bit flags for covered and ubiquitous blocks."""
    ubiquity_threshold = max(settings.fewest_pages, settings.ubiquity * host_pages)
    covered, ubiquitous = (
        stream.blocks_with(support >= min_pages, settings.coverage)
        for min_pages in (2, ubiquity_threshold)
    )
    flags = (covered * _COVERED + ubiquitous * _EVERYWHERE).astype(np.uint8)
    return [page_flags.tobytes() for page_flags in stream.by_page(flags)]


def _extract_article(page: Page, flags: bytes, template_slots: set[int]) -> str:
    in_template = [
        bool(flag & _COVERED) and slot in template_slots
        for flag, slot in zip(flags, page.slots)
    ]
    return page.article(in_template, [bool(flag & _EVERYWHERE) for flag in flags])


def _hash_page(page: Page) -> int:
    """Return a 64-bit hash of the page's ``content``."""
    return xxhash.xxh3_64_intdigest("\n".join([str(page.slots), *page.texts]).encode())


def _host_support(
    stream: TokenStream, repeats: list[dict[str, bytes]] | None
) -> np.ndarray:
    hashes, counts = (
        b"".join(part[field] for part in repeats or []) for field in ("names", "counts")
    )
    return stream.support_from(
        np.frombuffer(hashes, np.uint64), np.frombuffer(counts, np.uint64)
    )


def _join_shard_entries(
    packs: DataFrame, shard_metadata: DataFrame, num_partitions: int
) -> DataFrame:
    entries = packs.select(*_SHARD_KEYS, "entries").repartition(
        num_partitions, *_SHARD_KEYS
    )
    return entries.join(shard_metadata.hint("merge"), _SHARD_KEYS, "left")


def _stream(
    entries: list[tuple[Page, list]], settings: ExtractionSettings
) -> TokenStream:
    return TokenStream([page for page, _ in entries], settings.repeat_tokens)


def _rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[column].to_pylist() for column in columns))


def _serialize(value: Any) -> bytes:
    return zstandard.compress(pickle.dumps(value), _COMPRESSION_LEVEL)


def _deserialize(data: bytes) -> Any:
    return pickle.loads(zstandard.decompress(data))
