"""Non-equi joins on text: substring matching and trigram similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.text import ngrams
from firmlink.operators.joins import skew_join, sparse_join, tiled_join
from firmlink.operators.rows import spread, union_all, with_column_once
from firmlink.scratch import materialize, snapshot

MAX_INLINE_FRAGMENTS = 128
NUM_BANDS = 16
MAX_BUCKET_SIZE = 256
MAX_RANKED_TRIGRAMS = 65_536

_MEMBER_COLUMNS = ("text", "size", "bits")


def substring_join(
    texts: DataFrame,
    fragments: DataFrame,
    max_inline_fragments: int = MAX_INLINE_FRAGMENTS,
) -> DataFrame:
    """Join each row of `texts` to every distinct non-empty `fragment` that its `text` contains.

    Small fragment sets are inlined in the scan. Larger sets join on their first three characters.
    """
    fragments = fragments.where("fragment != ''").select("fragment").distinct()
    collected = [row.fragment for row in fragments.take(max_inline_fragments + 1)]
    if len(collected) <= max_inline_fragments:
        candidates = texts.withColumn(
            "fragment", F.explode(F.lit(collected).cast("array<string>"))
        )
    else:
        blocking_keys = F.concat(*(ngrams("text", width) for width in (1, 2, 3)))
        candidates = skew_join(
            texts.withColumn("anchor", F.explode(blocking_keys)),
            fragments.withColumn("anchor", F.substring("fragment", 1, 3)),
            "anchor",
        ).drop("anchor")
    return candidates.where(F.contains("text", "fragment"))


def find_similar_texts(
    texts: DataFrame, threshold: float = 0.8, crowded_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return (a, b, similarity) for distinct texts with trigram Jaccard similarity >= `threshold`.

    `texts` has one column, and a < b. MinHash LSH generates candidate pairs, finding a pair at the
    threshold with probability above 99%, and every candidate is verified exactly. Texts in an
    oversized bucket must also share one of their rarest trigrams, as any qualifying pair does.
    """
    if not 0.3 <= threshold <= 1:
        raise ValueError("the threshold must be between 0.3 and 1")
    distinct_texts = texts.toDF("text").where("length(text) >= 3").distinct()
    signatures = materialize(
        _compute_signatures(spread(distinct_texts, "text"), threshold)
    )
    banded = signatures.selectExpr("explode(buckets) AS bucket", *_MEMBER_COLUMNS)
    members, oversized = _separate_oversized_buckets(banded, crowded_bucket)
    if oversized is not None:
        rebucketed = _rebucket_by_rarest_trigrams(
            oversized, signatures.select("text"), threshold
        )
        within_limit, oversized = _separate_oversized_buckets(
            rebucketed, crowded_bucket
        )
        members = members.union(within_limit)

    # Both sides reuse one shuffle, and each pair is verified in the task that generates it.
    left, right = _alias_join_sides(spread(members, "bucket"))
    candidates = [
        _prune_candidate_pairs(left.join(right.hint("merge"), "bucket"), threshold)
    ]
    if oversized is not None:
        tiled_pairs = tiled_join(*_alias_join_sides(materialize(oversized)), "bucket")
        candidates.append(_prune_candidate_pairs(tiled_pairs, threshold).distinct())
    intersection_size = F.size(F.array_intersect(ngrams("a", 3), ngrams("b", 3)))
    return (
        with_column_once(union_all(candidates), "common", intersection_size)
        .selectExpr("a", "b", "common / (a_size + b_size - common) AS similarity")
        .where(F.col("similarity") >= threshold)
        .distinct()
    )


def _separate_oversized_buckets(
    members: DataFrame, max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of buckets up to `max_size`, and those of larger buckets (or None)."""
    sizes = members.groupBy("bucket").count()
    oversized = snapshot(sizes.where(F.col("count") > max_size).select("bucket"))
    if not oversized.count:
        return members, None
    return (
        sparse_join(members, oversized.rows, "bucket", "left_anti"),
        sparse_join(members, oversized.rows, "bucket", "left_semi"),
    )


def _alias_join_sides(members: DataFrame) -> list[DataFrame]:
    return [
        members.toDF("bucket", side, f"{side}_size", f"{side}_bits") for side in "ab"
    ]


def _prune_candidate_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs with a < b that could meet the threshold given their sizes and bitmaps."""
    # Each differing bit implies at least one trigram in the symmetric difference.
    min_difference = F.expr(
        "greatest(bit_count(a_bits ^ b_bits), abs(a_size - b_size))"
    )
    allowed_difference = F.expr("a_size + b_size") * (
        (1 - threshold) / (1 + threshold) + 1e-9
    )
    candidates = pairs.where(min_difference <= allowed_difference).where("a < b")
    return candidates.select("a", "b", "a_size", "b_size")


def _compute_signatures(texts: DataFrame, threshold: float) -> DataFrame:
    """Compute each text's trigram count (`size`), 64-bit trigram bitmap (`bits`) and LSH `buckets`.

    Uses the widest bands that still give 99% recall for pairs at the threshold.
    """
    band_width = max(w for w in range(1, 6) if (1 - threshold**w) ** NUM_BANDS < 0.01)

    def hash_band(band: int) -> str:
        min_hashes = (
            f"min(xxhash64(gram, {band * band_width + i}))" for i in range(band_width)
        )
        return f"xxhash64({', '.join(min_hashes)})"

    return (
        _explode_trigrams(texts)
        .withColumn("gram", F.xxhash64("gram"))
        .groupBy("text")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("bit_or(shiftleft(1L, int(gram & 63))) AS bits"),
            F.expr(f"array({', '.join(map(hash_band, range(NUM_BANDS)))}) AS buckets"),
        )
    )


def _rebucket_by_rarest_trigrams(
    members: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Split buckets by prefix filtering on each text's rarest trigrams.

    The prefix is long enough that similar texts always share one of its trigrams. This holds for
    any fixed trigram order, so only the most frequent trigrams need to be ranked.
    """
    counts = _explode_trigrams(texts).groupBy("gram").count()
    most_frequent = counts.orderBy(F.desc("count"), "gram").limit(MAX_RANKED_TRIGRAMS)
    ranked = (
        spread(members, "text")
        .groupBy(*_MEMBER_COLUMNS)
        .agg(F.collect_list("bucket").alias("buckets"))
        .withColumn("gram", F.explode(ngrams("text", 3)))
        .join(F.broadcast(most_frequent), "gram", "left")
        .groupBy(*_MEMBER_COLUMNS, "buckets")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"].alias(
                "grams"
            )
        )
    )
    prefix_length = (
        F.size("grams") - F.ceil(F.size("grams") * threshold - 1e-9).cast("int") + 1
    )
    return (
        materialize(ranked.withColumn("grams", F.slice("grams", 1, prefix_length)))
        .withColumn("bucket", F.explode("buckets"))
        .withColumn("gram", F.explode("grams"))
        .selectExpr("xxhash64(bucket, gram) AS bucket", *_MEMBER_COLUMNS)
    )


def _explode_trigrams(texts: DataFrame) -> DataFrame:
    return texts.select("text", F.explode(ngrams("text", 3)).alias("gram"))
