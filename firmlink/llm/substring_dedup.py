"""Exact substring deduplication: remove long byte sequences that occur earlier in the corpus.

The `segments` module sends segments that may share a window to the same task. Each task builds
Burrows-Wheeler transforms (BWTs) of small shards and merges them by interleave refinement. In the
merged suffix order, an interval with a long common prefix lists all occurrences of one substring,
and all but the earliest are duplicates.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_true_runs,
    to_span_list_array,
)
from firmlink.llm.columns import (
    alias_passthrough_columns,
    get_passthrough_aliases,
    restore_passthrough_columns,
)
from firmlink.llm.runtime import Columns, checkpoint, map_whole_groups, with_computed
from firmlink.llm.segments import KEY_SEGMENTS, WindowConfig, find_shared_segments
from firmlink.llm.suffixes import (
    burrows_wheeler,
    long_suffix_mask,
    merge_transforms,
    append_end_markers,
)
from firmlink.scratch import temporary_tables

MIN_BYTES = 100
SHARD_BYTES = 32 << 10
SHARDS_PER_MERGE = 4


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    key_segments: int = KEY_SEGMENTS,
) -> DataFrame:
    """Add `removed`, the maximal (start, end) spans of duplicate UTF-8 bytes, and the `kept` bytes.

    A byte is removed if it lies in a substring of length `min_bytes` that also starts earlier in
    the input: in a document with a smaller integer id, or earlier in the same document. Matches
    never cross document boundaries and are found by comparing bytes, not hashes. A span boundary
    may split a multi-byte character.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    Empty input produces empty output. Existing `removed` and `kept` columns are replaced; all
    other columns pass through.
    """
    windows = WindowConfig(min_bytes, anchor=max(1, min_bytes // 3))
    text_bytes = F.col(get_passthrough_aliases(docs)[text]).cast("binary")
    symbols = F.coalesce(text_bytes, F.lit(b"")).alias("symbols")
    rank = F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1)).alias("rank")
    keyed_docs = docs.select(*alias_passthrough_columns(docs), rank).withColumn(
        "stream", F.xxhash64("rank", symbols)
    )
    streams = keyed_docs.select("rank", "stream", symbols, F.expr("0L AS scope"))
    with temporary_tables(docs.sparkSession, keep_last=True):
        segments = find_shared_segments(streams, windows, key_segments)
        removal_spans = checkpoint(
            _find_removal_spans(segments, windows, shard_bytes)
        ).rows

    kept_slices_sql = """zip_with(
        array_prepend(removed.end, 0L), array_append(removed.start, bigint(length(symbols))),
        (low, high) -> string(substring(symbols, int(low + 1), int(high - low))))"""
    removed = F.coalesce("removed", F.array()).alias("removed")
    docs_with_spans = keyed_docs.join(removal_spans, ["rank", "stream"], "left").select(
        *keyed_docs.columns, symbols, removed
    )
    kept_bytes = F.expr(f"binary(concat_ws('', {kept_slices_sql}))")
    return restore_passthrough_columns(
        docs_with_spans, docs, removed=F.col("removed"), kept=kept_bytes
    )


def _find_removal_spans(
    segments: DataFrame, windows: WindowConfig, shard_bytes: int
) -> DataFrame:
    """Return (rank, stream, removed) for each document that has bytes to remove."""
    # Deduplicate segments before the shuffle: only the earliest copy can hold a first occurrence.
    deduplicated_segments = (
        segments.groupBy("key", "symbols")
        .agg(F.min(F.struct("rank", "stream", "start")).alias("place"))
        .select("key", "symbols", "place.*")
    )
    first_occurrences = map_whole_groups(
        deduplicated_segments,
        "key",
        "rank long, stream long, start long, end long",
        partial(_find_first_occurrences, windows, shard_bytes),
        chunk_bytes=SHARDS_PER_MERGE * shard_bytes,
    )
    candidate_runs = segments.selectExpr(
        "rank",
        "stream",
        "start",
        f"start + length(symbols) - {windows.length - 1} AS end",
    )
    signed_runs = (
        candidate_runs.withColumn("sign", F.lit(1))
        .union(first_occurrences.withColumn("sign", F.lit(-1)))
        .groupBy("rank", "stream")
        .agg(F.collect_set(F.struct("start", "end", "sign")).alias("runs"))
    )
    spans = with_computed(
        signed_runs,
        F.col("runs"),
        "removed array<struct<start: long, end: long>>",
        partial(_compute_covered_spans, windows.length),
    )
    return spans.where("size(removed) > 0").drop("runs")


def _find_first_occurrences(
    windows: WindowConfig, shard_bytes: int, segments: pa.RecordBatch
) -> Columns:
    """Return the runs of window start positions at which a substring occurs for the first time."""
    segments = segments.sort_by(
        [(name, "ascending") for name in ("rank", "stream", "start")]
    )
    symbols, offsets = windows.symbols(segments["symbols"])
    text, offsets = append_end_markers(symbols + np.uint16(1), offsets)

    num_shards = -(-len(text) // shard_bytes)
    shard_offsets = np.unique(
        offsets[np.searchsorted(offsets, np.linspace(0, len(text), num_shards + 1))]
    )
    transforms, positions = [], []
    for shard_start, shard_end in pairwise(shard_offsets):
        transform, suffixes = burrows_wheeler(
            text[shard_start:shard_end], int(np.diff(offsets).max())
        )
        transforms.append(transform)
        positions.append(shard_start + suffixes)
    positions = np.concatenate(positions)

    merged = merge_transforms(transforms, windows.length)
    is_window = long_suffix_mask(offsets, windows.length)[positions]
    suffixes, interval_offsets = merged.intervals(is_window, windows.length)
    is_first = np.zeros(len(text), bool)
    is_first[np.minimum.reduceat(positions[suffixes], interval_offsets[:-1])] = True

    starts, ends, segment_run_offsets = find_true_runs(is_first, offsets)
    segment_ids = offsets_to_segment_ids(segment_run_offsets)
    shift = (segments["start"].to_numpy() - offsets[:-1])[segment_ids]
    doc_keys = {name: segments[name].take(segment_ids) for name in ("rank", "stream")}
    return doc_keys | {"start": starts + shift, "end": ends + shift}


def _compute_covered_spans(min_bytes: int, runs: pa.Array) -> Columns:
    """Return the merged byte spans covered by duplicate windows.

    Duplicates are the candidate windows (sign 1) minus the first occurrences (sign -1).
    """
    starts, ends, signs = (field.to_numpy() for field in runs.flatten().flatten())
    doc_base = (
        offsets_to_segment_ids(lengths_to_offsets(runs.value_lengths().to_numpy()))
        << 32
    )
    endpoints, endpoint_indices = np.unique(
        np.concatenate([doc_base + starts, doc_base + ends]), return_inverse=True
    )
    duplicate_runs = np.flatnonzero(
        np.cumsum(np.bincount(endpoint_indices, np.concatenate([signs, -signs]))) > 0
    )
    span_starts = endpoints[duplicate_runs]
    span_ends = endpoints[duplicate_runs + 1] + min_bytes - 1

    is_boundary = np.ones(len(span_starts) + 1, bool)
    is_boundary[1:-1] = span_starts[1:] > span_ends[:-1]
    span_starts = span_starts[is_boundary[:-1]]
    span_ends = span_ends[is_boundary[1:]]
    offsets = np.searchsorted(span_starts >> 32, np.arange(len(runs) + 1))
    return {
        "removed": to_span_list_array(
            span_starts & 0xFFFFFFFF, span_ends & 0xFFFFFFFF, offsets
        )
    }
