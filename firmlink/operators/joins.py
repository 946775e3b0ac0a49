"""Equi-joins that stay parallel when the join key is heavily skewed."""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.operators.rows import spread, union_all

TILE_ROWS = 512
FILTER_WORDS = 1 << 19


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    broadcast: bool = False,
) -> DataFrame:
    """Plan `left.join(right, on, how)` so that adaptive query execution (AQE) can split a hot key.

    Spark does not split a skewed join that shares its shuffle with an aggregation or another join,
    as nearly every lookup here does. Also joining on a hash of the key, seeded by `how` and the
    column names of `right`, gives the join its own shuffle. Filters on the key are still pushed
    down to both scans, and a side that turns out to be small is still broadcast.

    `how` is inner, left, left_semi or left_anti; in the last three the skewed side must be `left`.
    `where` is an additional join condition. Set `broadcast` if `right` is known to be small, which
    avoids the shuffle and therefore the hash.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_field = left.schema[keys[0]]
    seed = crc32(repr([how, *right.columns]).encode())
    right_key = f"try_cast(`_{key_field.name}` AS {key_field.dataType.simpleString()})"
    predicates = [f"`{key}` = `_{key}`" for key in keys]
    if broadcast:
        right = F.broadcast(right)
    else:
        predicates.append(
            f"hash(`{key_field.name}`, '{seed:08x}') = hash({right_key}, '{seed:08x}')"
        )
    keys_match = F.expr(" AND ".join(predicates))
    aliases = {key: "_" + key for key in keys}
    condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def sparse_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    right_count: int | None = None,
) -> DataFrame:
    """Run a `skew_join` in which few `left` rows match, without shuffling most unmatched rows.

    A Bloom filter of the keys in `right` is broadcast as at most FILTER_WORDS rows. Rows that pass
    it are joined exactly, so its size affects only performance. A left or left_anti join reads
    `left` twice, and every join reads `right` twice.

    Pass its row count as `right_count` if `right` holds little besides keys. At FILTER_WORDS rows
    or fewer, `right` is broadcast instead of the filter and each side is read once.
    """
    if right_count is not None and right_count <= FILTER_WORDS:
        return skew_join(left, right, on, how, broadcast=True)
    keys = [on] if isinstance(on, str) else list(on)
    cast_keys = (
        f"try_cast(`{key}` AS {left.schema[key].dataType.simpleString()})"
        for key in keys
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    word_index = F.expr(f"pmod({key_hash} >> 18, {FILTER_WORDS})")
    mask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    probed = left.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.expr(f"(coalesce(_bits, 0) & ({mask})) = ({mask})")

    joined = skew_join(
        probed.where(might_match).drop(*bloom_filter.columns), right, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return union_all([joined, probed.where(~might_match).drop(*bloom_filter.columns)])


def with_membership_flag(
    rows: DataFrame, column: str, values: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean `flag` for whether `column` is in `values`, a column of distinct values."""
    joined = skew_join(
        rows, values.toDF(column).withColumn(flag, F.lit(True)), column, "left"
    )
    return joined.withColumn(flag, F.isnotnull(flag))


def tiled_join(
    left: DataFrame, right: DataFrame, *keys: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys into tiles.

    AQE detects skew by input size, so it misses a key whose few thousand rows join into millions.
    Each tile holds about `tile_rows` left rows and a copy of the key's right rows.
    """
    tiles_per_key = F.ceil(F.count("*") / tile_rows).alias("_tiles")
    hot_keys = left.groupBy(*keys).agg(tiles_per_key).where("_tiles > 1")
    num_tiles = F.coalesce("_tiles", F.lit(1))
    salted = skew_join(left, hot_keys, keys, "left").select(
        *left.columns, F.pmod(F.xxhash64(*left.columns), num_tiles).alias("_tile")
    )
    replicated = skew_join(right, hot_keys, keys, "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("_tile")
    )
    join_keys = [*keys, "_tile"]
    return (
        spread(salted, *join_keys)
        .join(spread(replicated, *join_keys).hint("merge"), join_keys)
        .drop("_tile")
    )
