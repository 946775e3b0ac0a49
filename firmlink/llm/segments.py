"""Partition a corpus so that each task can index its own data without missing any duplicates.

Every window of a stream has an anchor: the fixed-length substring with the smallest hash (its
minimizer). Identical windows have identical anchors. A segment is a run of consecutive windows with
the same anchor, so partitioning segments by anchor co-locates identical windows from all streams.
Segments with a unique anchor are never shuffled. Hashes are used only for partitioning here, so a
collision adds work but does not affect results.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_list_array,
    mix,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from firmlink.llm.runtime import Columns, checkpoint, iter_chunks, map_chunks
from firmlink.llm.texts import Texts, hash_spans
from firmlink.operators.rows import union_all

KEY_SEGMENTS = 2_048

_MAX_BATCH_BYTES = 64 << 20
_CACHE_BYTES = 128 << 10


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window settings: window `length` and `anchor` in symbols, symbol `width` in bytes."""

    length: int
    anchor: int
    width: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.length:
            raise ValueError("a window must hold at least one symbol, and its anchor")

    def symbols(self, streams: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the binary streams as a flat symbol array and per-stream offsets."""
        raw = Texts.of(streams)
        return raw.data.view(f"<u{self.width}"), raw.offsets // self.width

    def runs(self, streams: pa.Array) -> dict[str, np.ndarray]:
        """Return each segment's `stream`, `start`, window `count`, anchor offset `lead` and `key`."""
        chunk_runs, stream_offset = [], 0
        for chunk in iter_chunks(streams, _CACHE_BYTES):
            chunk_runs.append(self._runs(chunk))
            chunk_runs[-1]["stream"] += stream_offset
            stream_offset += len(chunk)
        return {
            name: np.concatenate([runs[name] for runs in chunk_runs])
            for name in chunk_runs[0]
        }

    def _runs(self, streams: pa.Array) -> dict[str, np.ndarray]:
        symbols, offsets = self.symbols(streams)
        hashes, span = symbols * np.uint32(0x9E3779B1), 1
        while step := min(span, self.anchor - span):
            hashes ^= hashes >> 15
            hashes = hashes[:-step] * np.uint32(0x85EBCA6B) + hashes[step:]
            span = span + step

        # Pack the position into the low 32 bits so that ties resolve to the leftmost anchor.
        minimizers = np.arange(len(hashes), dtype="<u8")
        span = 1
        minimizers.view("<u4")[1::2] = hashes
        while step := min(span, self.length - self.anchor + 1 - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step

        is_start = run_start_mask(minimizers)
        is_start[offsets[offsets < len(minimizers)]] = True
        starts = np.flatnonzero(is_start)
        stream_idx = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts, len(minimizers))[1:],
            offsets[stream_idx + 1] - self.length + 1,
        )
        starts, ends, stream_idx = (
            column[ends > starts] for column in (starts, ends, stream_idx)
        )
        anchor_starts = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
        anchor_bytes = np.full(len(anchor_starts), self.anchor * self.width)
        keys = hash_spans(
            symbols.view(np.uint8), anchor_starts * self.width, anchor_bytes
        )
        return {
            "stream": stream_idx,
            "start": starts - offsets[stream_idx],
            "count": ends - starts,
            "lead": anchor_starts - starts,
            "key": keys.view(np.int64),
        }


def find_shared_segments(
    streams: DataFrame, windows: WindowConfig, max_segments_per_key: int = KEY_SEGMENTS
) -> DataFrame:
    """Return the segments that may contain a window duplicated within the same scope.

    `streams` has a binary `symbols` column and two long columns: `stream` (a hash identifying the
    row) and `scope`. The result keeps every column except `scope`, with `symbols` sliced to the
    segment at `start`. Each duplicated window belongs to exactly one segment of its row, and
    identical windows share a `key`. No key has more than `max_segments_per_key` distinct segments.
    A segment flagged `alone` is the only one from its stream with that key.
    """
    anchors = map_chunks(
        streams.select("stream", "scope", "symbols"),
        "key long, stream long, start int",
        partial(_list_anchors, windows),
        _MAX_BATCH_BYTES,
    )
    candidate_starts = checkpoint(
        anchors.withColumn("copies", F.expr("count(*) OVER (PARTITION BY key)"))
        .where("copies > 1 OR start < 0")
        .groupBy("stream")
        .agg(
            F.expr("sort_array(collect_set(if(start < 0, ~start, start))) AS wanted"),
            F.expr("count(*) AS listed"),
        )
        .selectExpr("stream", "wanted", "listed = size(wanted) AS unrepeated")
    )
    segment_fields = "key long, start long, lead long, alone boolean"
    schema = f"{streams.drop('scope').schema.toDDL()}, {segment_fields}"
    candidate_segments = map_chunks(
        streams.join(candidate_starts.rows, "stream"),
        schema,
        partial(_cut_segments, windows),
    )
    segments = checkpoint(candidate_segments).rows
    candidate_starts.discard()

    non_skewed_dfs = []
    bucket_size = windows.length - windows.anchor + 1
    while bucket_size > 1:
        distinct_counts = (
            segments.select("key", F.xxhash64("symbols"))
            .distinct()
            .groupBy("key")
            .count()
        )
        skewed_keys = checkpoint(
            distinct_counts.where(F.col("count") > max_segments_per_key).select("key")
        )
        if not skewed_keys.count:
            break
        bucket_size = max(1, bucket_size // 4)
        non_skewed_dfs.append(segments.join(skewed_keys.rows, "key", "left_anti"))
        segments = segments.join(skewed_keys.rows, "key", "left_semi")
        segments = checkpoint(_refine_segments(segments, windows, bucket_size)).rows
    return union_all([*non_skewed_dfs, segments]).drop("lead")


def _list_anchors(windows: WindowConfig, batch: pa.RecordBatch) -> Columns:
    """Return one row per segment, using each anchor key only once per batch.

    An anchor that repeats within the batch is known to be shared and is flagged by bitwise
    complementing `start`. All but one of its rows get random keys to avoid skew on common anchors.
    """
    runs = windows.runs(batch["symbols"])
    keys = runs["key"] ^ batch["scope"].to_numpy()[runs["stream"]]
    stream_ids = batch["stream"].to_numpy()[runs["stream"]]
    starts = runs["start"]
    order = np.argsort(keys)
    group_offsets = run_offsets(keys[order])
    group_sizes = np.diff(group_offsets)
    duplicate_idx = np.delete(order, group_offsets[:-1])
    keys[duplicate_idx] = mix(
        (stream_ids[duplicate_idx] + duplicate_idx).view(np.uint64)
    ).view(np.int64)
    starts[order[np.repeat(group_sizes > 1, group_sizes)]] ^= -1
    return {"key": keys, "stream": stream_ids, "start": starts}


def _cut_segments(windows: WindowConfig, batch: pa.RecordBatch) -> Columns:
    symbols, offsets = windows.symbols(batch["symbols"])
    starts, list_offsets = flatten_list_array(batch["wanted"])
    is_candidate_start = np.zeros(len(symbols) + 1, bool)
    is_candidate_start[
        np.minimum(offsets[offsets_to_segment_ids(list_offsets)] + starts, len(symbols))
    ] = True

    runs = windows.runs(batch["symbols"])
    is_selected = is_candidate_start[offsets[runs["stream"]] + runs["start"]]
    runs = {name: column[is_selected] for name, column in runs.items()}
    lengths = runs["count"] + windows.length - 1
    segment_symbols = symbols[
        concat_ranges(offsets[runs["stream"]] + runs["start"], lengths)
    ]
    stream_key_hashes = mix(runs["stream"].view(np.uint64)).view(np.int64) + runs["key"]
    _, group_ids, group_sizes = np.unique(
        stream_key_hashes, return_inverse=True, return_counts=True
    )
    passthrough = batch.drop_columns(["symbols", "wanted"]).take(runs["stream"])
    return dict(zip(passthrough.column_names, passthrough.columns, strict=True)) | {
        "symbols": to_binary_array(segment_symbols, lengths_to_offsets(lengths)),
        "key": runs["key"] ^ passthrough["scope"].to_numpy(),
        "start": runs["start"],
        "lead": runs["lead"],
        "alone": (group_sizes[group_ids] == 1)
        & passthrough["unrepeated"].to_numpy(zero_copy_only=False),
    }


def _refine_segments(
    segments: DataFrame, windows: WindowConfig, bucket_size: int
) -> DataFrame:
    """Split segments so that each key covers at most `bucket_size` anchor offsets within a window.

    The smaller the bucket, the longer the substring common to its windows, which is hashed into the
    key. This spreads the contexts of a common phrase across keys, while identical windows still
    share one.
    """
    length, width = windows.length, windows.width
    last_window_offset = f"(lead - (length(symbols) div {width} - {length}))"
    max_offset = f"least(lead, low + {bucket_size - 1})"
    min_offset = f"greatest({last_window_offset}, low)"

    def slice_symbols_sql(start: str, count: str) -> str:
        return f"substring(symbols, int({width} * ({start}) + 1), int({width} * ({count})))"

    column_overrides = {
        "key": f"xxhash64(key, low, {slice_symbols_sql('lead - low', str(length - bucket_size + 1))})",
        "start": f"start + lead - {max_offset}",
        "lead": max_offset,
        "symbols": slice_symbols_sql(
            f"lead - {max_offset}", f"{max_offset} - {min_offset} + {length}"
        ),
    }
    bucket_starts_sql = f"explode(sequence({last_window_offset} - {last_window_offset} % {bucket_size}, lead, {bucket_size})) AS low"
    return segments.selectExpr("*", bucket_starts_sql).selectExpr(
        *(f"{column_overrides.get(name, name)} AS {name}" for name in segments.columns)
    )
