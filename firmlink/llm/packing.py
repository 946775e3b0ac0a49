"""Bin-pack pieces of documents into as few training sequences as possible.

Groups of pieces are packed independently by best-fit decreasing. Nearly full bins are finalized.
The remaining bins become the items of the next level, which merges several groups. This repeats
until one group is left.
"""

import math
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import run_offsets
from firmlink.llm.columns import alias_passthrough_columns, restore_passthrough_columns
from firmlink.llm.runtime import Columns, checkpoint, map_whole_groups
from firmlink.operators.rows import union_all

GROUP_PIECES = 16_384
FAN_IN = 4
FULL_BIN_RATIO = 0.995

_PLACEMENT_SCHEMA = "item long, length long, bin long, offset long, open boolean"


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin."""
    bin_ids = list(range(len(sizes)))
    offsets = [0] * len(sizes)
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        free_space = capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_ids[item] = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        offsets[item] = capacity - free_space
        bins_by_free_space.setdefault(free_space - size, []).append(bin_ids[item])
        free_space_mask |= 1 << (free_space - size)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    length: str = "length",
    group_pieces: int = GROUP_PIECES,
    nearly_full: float = FULL_BIN_RATIO,
) -> DataFrame:
    """Add `sequence_id` and `offset`, which place each piece in a sequence without gaps.

    A task packs about `group_pieces` pieces at a time. To maintain that size at every level, a group
    forwards only its least-filled bins, up to `group_pieces // FAN_IN` pieces, and emits the rest.

    Every row is a separate piece, including duplicates. Other columns pass through, unless an added
    column overwrites them. A null length counts as 0; one that is negative or above `capacity`
    raises a ValueError. Equal pieces may be placed in any order. Empty input gives empty output.
    """
    if capacity < 1 or group_pieces < 1:
        raise ValueError("capacity and group_pieces must be positive")
    size = F.coalesce(F.col(length).cast("long"), F.lit(0))
    indexed = checkpoint(
        pieces_df.select(
            *alias_passthrough_columns(pieces_df),
            size.alias("length"),
            F.monotonically_increasing_id().alias("item"),
        ),
        misfits=F.count_if(~F.col("length").between(0, capacity)),
    )
    if indexed.totals["misfits"]:
        raise ValueError(
            f"{indexed.totals['misfits']} pieces do not fit into {capacity} tokens"
        )

    pending_df = indexed.rows.selectExpr(
        "item", "length", "item AS bin", "0L AS offset"
    )
    num_groups = math.ceil(indexed.count / group_pieces)
    finalized_dfs = []
    for level in count():
        max_open_pieces = group_pieces // FAN_IN if num_groups > 1 else 0
        group_id = F.pmod(F.xxhash64("bin", F.lit(level)), F.lit(max(num_groups, 1)))
        grouped_df = pending_df.withColumn("group", group_id)
        placements = checkpoint(
            _pack_groups(grouped_df, capacity, nearly_full * capacity, max_open_pieces),
            waiting=F.count_if("open"),
        )
        finalized_dfs.append(placements.rows.where("NOT open"))
        if not placements.totals["waiting"]:
            break
        pending_df = placements.rows.where("open").drop("open")
        num_groups = math.ceil(placements.totals["waiting"] / group_pieces)

    packed_df = indexed.rows.join(
        union_all(finalized_dfs).select("item", "bin", "offset"), "item"
    )
    return restore_passthrough_columns(
        packed_df, pieces_df, sequence_id=F.col("bin"), offset=F.col("offset")
    )


def assemble_sequences(packed_df: DataFrame, ids: str = "ids") -> DataFrame:
    """Return (sequence_id, n_pieces, ids), concatenating each sequence's binary `ids` by offset."""
    sorted_ids = F.sort_array(
        F.collect_list(F.struct("offset", F.col(ids).alias("ids")))
    )["ids"]
    concatenated = F.aggregate(
        sorted_ids, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return packed_df.groupBy("sequence_id").agg(
        F.count("*").alias("n_pieces"), concatenated.alias("ids")
    )


def _pack_groups(
    grouped_df: DataFrame, capacity: int, full_threshold: float, max_open_pieces: int
) -> DataFrame:
    """Pack each group's existing bins as items. A new bin inherits the id of its first item."""

    def pack_group(group: pa.RecordBatch) -> Columns:
        lengths = group["length"].to_numpy()
        bin_ids, piece_to_item = np.unique(group["bin"].to_numpy(), return_inverse=True)
        sizes = np.bincount(piece_to_item, lengths).astype(np.int64)
        item_to_bin, offsets = best_fit_decreasing(sizes, capacity)
        piece_to_bin = item_to_bin[piece_to_item]

        bin_loads = np.bincount(piece_to_bin, lengths)
        piece_counts = np.bincount(piece_to_bin)
        load_order = np.argsort(bin_loads, kind="stable")
        is_open = bin_loads < full_threshold
        is_open[load_order[np.cumsum(piece_counts[load_order]) > max_open_pieces]] = (
            False
        )
        return {
            "bin": bin_ids[piece_to_bin],
            "offset": group["offset"].to_numpy() + offsets[piece_to_item],
            "open": is_open[piece_to_bin],
        }

    def pack_batch(batch: pa.RecordBatch) -> Columns:
        groups = [
            pack_group(batch[start:end])
            for start, end in pairwise(run_offsets(batch["group"].to_numpy()))
        ]
        placements = {
            name: np.concatenate([group[name] for group in groups])
            for name in groups[0]
        }
        return placements | {"item": batch["item"], "length": batch["length"]}

    return map_whole_groups(grouped_df, "group", _PLACEMENT_SCHEMA, pack_batch)
