"""Mix sources to target weights and partition the result into shuffled shards.

Each source is shuffled by a hash and split into blocks. Its target determines its block quota: some
full passes over the source plus a partial pass. A binary tree over the shards then splits the
quotas by multivariate hypergeometric sampling, which gives every shard the composition that a
global shuffle of the blocks would, with exact totals and without a global sort.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import concat_ranges
from firmlink.llm.columns import (
    alias_passthrough_columns,
    get_passthrough_aliases,
    restore_passthrough_columns,
)
from firmlink.llm.runtime import Columns, checkpoint, map_chunks
from firmlink.operators.ordered import running_sum, scan_groups, top_per_group

MAX_SOURCES = 100_000
SHARD_SIZE = 1 << 21
BLOCKS_PER_SHARD = 256

# NumPy's hypergeometric sampler requires a population of fewer than 10^9 items.
_MAX_BLOCKS = 900_000_000
_DRAW_RANGE = 1 << 62
_NUM_BANDS = 256
_TRIED_EXCEPTIONS = 64

Source = str | None


@dataclass(frozen=True)
class SourceAllocation:
    """A source's total size and its target size in the mix."""

    size: int
    target: Fraction


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def allocate_by_weight(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_passes: int,
) -> dict[Source, SourceAllocation]:
    """Allocate `total` by weight, capping each source at `max_passes` times its size.

    Any amount above a cap is redistributed to the other sources. A source without a weight gets 0.
    """
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        fair_share = remaining * active_weights[source] / remaining_weight
        targets[source] = min(fair_share, Fraction(max_passes * sizes[source]))
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return {
        source: SourceAllocation(size, targets[source])
        for source, size in sizes.items()
    }


def compute_shard_quota(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to earlier shards and to this shard.

    Each tree node has its own seed, so every shard can compute its quota independently.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, num_shards
    while high - low > 1:
        mid = (low + high) // 2
        left_capacity = total * mid // num_shards - total * low // num_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < mid:
            quotas, high = left_quotas, mid
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = mid
    return offsets, quotas


def _find_cutoffs(
    units_df: DataFrame, order_col: str, targets_df: DataFrame
) -> DataFrame:
    """Find the unit (`crossing`) at which each source's cumulative size first exceeds its target.

    `targets_df` has the columns (name, wanted). In the output, `wanted` is the part of that unit
    needed to reach the target, and `excess` is the remainder.
    """
    cumulative_df = scan_groups(
        units_df, ["source"], [order_col], upto=running_sum(F.col("size"))
    )
    residual_exprs = ("wanted - (upto - size) AS wanted", "upto - wanted AS excess")
    return checkpoint(
        cumulative_df.join(F.broadcast(targets_df), F.expr("source <=> name"))
        .where("upto - size <= wanted AND wanted < upto")
        .selectExpr("name", f"{order_col} AS crossing", *residual_exprs)
    ).rows


class Mixer:
    """Computes the source sizes of `docs` once, and samples mixes of whole documents from them.

    `size` is the unit of the targets, by default the word count of `text`. A null or negative size
    counts as 0, and null is treated as a regular source. Rows of a source with the same `doc_id` and
    size, such as duplicate rows, all count but are sampled as one document. Results depend on
    `seed` and never on partitioning. Empty input gives empty output. Weights are specified per
    source, so more than `MAX_SOURCES` sources raise a ValueError.

    Attributes:
        sizes: The total size of each source, ordered by code point with null last.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column | None = None,
        source: str = "source",
        doc_id: str = "doc_id",
        seed: int = 0,
    ) -> None:
        size = F.greatest(
            (word_count("text") if size is None else size).cast("long"), F.lit(0)
        )
        sample_key = F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.lit(_DRAW_RANGE))
        self._docs = docs
        self._spark = docs.sparkSession
        self._seed = seed
        self._rows = docs.select(
            *alias_passthrough_columns(docs),
            F.col(source).cast("string").alias("source"),
            F.col(doc_id).alias("id"),
            F.explode(F.array(size)).alias("size"),
        ).withColumn("draw", sample_key)
        self._units = checkpoint(
            self._rows.groupBy("source", "draw").agg(F.sum("size").alias("size"))
        ).rows
        totals_df = self._units.groupBy("source").agg(F.sum("size"))
        source_sizes = (
            totals_df.orderBy(F.asc_nulls_last("source"))
            .limit(MAX_SOURCES + 1)
            .collect()
        )
        if len(source_sizes) > MAX_SOURCES:
            raise ValueError(
                f"there are more than {MAX_SOURCES} sources; group them first"
            )
        self.sizes: dict[Source, int] = dict(source_sizes)

    def shares(
        self,
        weights: Mapping[Source, float],
        total: int | None = None,
        max_passes: int = 3,
    ) -> dict[Source, SourceAllocation]:
        """Return the source allocations for a mix of size `total`, by default the input size."""
        total = sum(self.sizes.values()) if total is None else total
        return allocate_by_weight(self.sizes, weights, total, max_passes)

    def mix(
        self,
        allocations: Mapping[Source, SourceAllocation],
        shard_size: int = SHARD_SIZE,
    ) -> DataFrame:
        """Return one row per sampled document and pass, with a zero-based `pass_no` and its `shard`.

        Each source is within half a document of its target. Each shard is shuffled and contained in
        one partition. Input columns with the same name as an added column are overwritten.
        """
        total = math.ceil(sum(allocation.target for allocation in allocations.values()))
        block_size = max(shard_size // BLOCKS_PER_SHARD, total // _MAX_BLOCKS + 1)
        plan = self._plan(allocations, block_size)
        block_shards_df = self._deal(
            plan["quota"].to_numpy(), max(1, math.ceil(total / shard_size))
        )

        in_partial_pass_sql = "(draw < cut) != array_contains(exceptions, draw)"
        plan_df = F.broadcast(self._spark.createDataFrame(plan))
        sampled_df = (
            self._rows.join(plan_df, F.expr("source <=> name"))
            .withColumn("uses", F.expr(f"int(passes) + int({in_partial_pass_sql})"))
            .withColumn(
                "pass_no", F.expr("explode(if(uses > 0, sequence(0, uses - 1), NULL))")
            )
            .selectExpr(
                *get_passthrough_aliases(self._docs).values(),
                "draw",
                "pass_no",
                "source_no",
                f"""least(pass_no * blocks + least(floor(draw / {_DRAW_RANGE}D * blocks), blocks - 1),
                          quota - 1) AS block""",
            )
        )
        sharded_df = (
            sampled_df.join(block_shards_df, ["source_no", "block"])
            .repartition("shard")
            .sortWithinPartitions("shard", F.xxhash64("draw", "pass_no", "source_no"))
        )
        return restore_passthrough_columns(
            sharded_df, self._docs, pass_no=F.col("pass_no"), shard=F.col("shard")
        )

    def _plan(
        self, allocations: Mapping[Source, SourceAllocation], block_size: int
    ) -> pa.Table:
        """Build each source's sampling plan: full `passes`, partial-pass selection and block quota."""
        pass_splits = {
            s: divmod(round(allocation.target), allocation.size or 1)
            for s, allocation in allocations.items()
        }
        partial_passes = self._partial_passes(
            {s: remainder for s, (_, remainder) in pass_splits.items() if remainder}
        )
        plan = []
        for source_no, (source, (passes, _)) in enumerate(pass_splits.items()):
            cutoff, exceptions = partial_passes.get(source, (0, []))
            num_blocks = max(1, math.ceil(allocations[source].size / block_size))
            quota = passes * num_blocks + (
                cutoff * num_blocks // _DRAW_RANGE + 1
                if source in partial_passes
                else 0
            )
            plan.append(
                (source, exceptions, source_no, passes, cutoff, num_blocks, quota)
            )
        int_fields = dict.fromkeys(
            ("source_no", "passes", "cut", "blocks", "quota"), pa.int64()
        )
        plan_type = pa.struct(
            {"name": pa.string(), "exceptions": pa.list_(pa.int64()), **int_fields}
        )
        return pa.Table.from_struct_array(pa.array(plan, plan_type))

    def _partial_passes(
        self, targets: Mapping[Source, int]
    ) -> dict[Source, tuple[int, list[int]]]:
        """Return each source's exclusive `draw` cutoff, and the exceptions needed to meet its target.

        The document that crosses the target is either excluded, with later ones added to fill the
        shortfall, or included, with earlier ones removed. The option closer to the target is used.
        """
        names = pa.array(targets.keys(), pa.string())
        sizes = pa.array(targets.values(), pa.int64())
        targets_df = self._spark.createDataFrame(
            pa.table({"name": names, "wanted": sizes})
        )
        # Only the band of `draw` values in which a source crosses its target needs to be sorted.
        banded_df = self._units.withColumn(
            "band", F.expr(f"draw div {_DRAW_RANGE // _NUM_BANDS}")
        )
        band_sizes_df = banded_df.groupBy("source", "band").agg(
            F.sum("size").alias("size")
        )
        targets_df = _find_cutoffs(band_sizes_df, "band", targets_df).drop("excess")
        in_band = F.expr("source <=> name AND band = crossing")
        cutoff_band_df = banded_df.join(F.broadcast(targets_df), in_band, "left_semi")
        options_sql = """explode(array(
            struct(name, crossing AS cut, wanted AS gap),
            struct(name, crossing + 1 AS cut, excess AS gap))) AS way"""
        options_df = _find_cutoffs(cutoff_band_df, "draw", targets_df).selectExpr(
            "name", "crossing", options_sql
        )
        reduces_gap_sql = "size <= way.gap AND (draw > crossing) = (way.cut = crossing)"
        candidates_df = self._units.join(
            F.broadcast(options_df),
            F.expr(f"source <=> name AND (draw = crossing OR {reduces_gap_sql})"),
        )
        greedy_fill_sql = """aggregate(
            sort_array(collect_list(struct(size, draw)), false),
            named_struct('miss', way.gap, 'draws', cast(array() AS array<long>)),
            (fix, doc) -> if(doc.size > fix.miss, fix, named_struct(
                'miss', fix.miss - doc.size, 'draws', array_append(fix.draws, doc.draw))))"""
        best_options_df = (
            top_per_group(candidates_df, "way", ["draw"], _TRIED_EXCEPTIONS)
            .groupBy("way")
            .agg(F.expr(greedy_fill_sql).alias("fix"))
            .groupBy("way.name")
            .agg(F.expr("min(struct(fix.miss, way.cut, fix.draws))"))
        )
        return {
            source: (best.cut, best.draws) for source, best in best_options_df.collect()
        }

    def _deal(self, quotas: np.ndarray, num_shards: int) -> DataFrame:
        """Assign disjoint ranges of each source's permuted blocks to shards: (source_no, block, shard)."""
        seed = self._seed
        rng = np.random.default_rng(self._seed)
        moduli = np.maximum(quotas, 1)
        shifts = rng.integers(moduli)
        strides = rng.integers(moduli)
        while (not_coprime := np.gcd(strides, moduli) != 1).any():
            strides[not_coprime] += 1

        def assign_blocks(batch: pa.RecordBatch) -> Columns:
            shard = batch["id"][0].as_py()
            offsets, counts = compute_shard_quota(quotas, num_shards, shard, seed)
            source_idx = np.repeat(np.arange(len(counts)), counts)
            blocks = (
                concat_ranges(offsets, counts) * strides[source_idx]
                + shifts[source_idx]
            ) % moduli[source_idx]
            return {
                "source_no": source_idx,
                "block": blocks,
                "shard": np.full(len(blocks), shard),
            }

        schema = "source_no long, block long, shard long"
        block_shards_df = map_chunks(
            self._spark.range(num_shards), schema, assign_blocks, chunk_bytes=1
        )
        return checkpoint(block_shards_df).rows
