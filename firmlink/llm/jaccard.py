"""Group documents by the exact Jaccard similarity of their word shingles.

Unrelated documents are all at a distance of nearly 1 from each other, so pivots cannot partition
them. Two lossless filters therefore narrow the search to candidate regions first, and `metric_join`
then finds every match within each region:

1. Unique-shingle filter: a document with too many shingles found in no other document has no match.
2. Prefix filter: with shingles sorted rarest first, two similar sets share one in their prefixes.
   The sets that share a prefix shingle form a candidate block (`circle`), and overlapping blocks
   form a region.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    to_list_array,
    mix,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sum,
)
from firmlink.llm.columns import (
    alias_passthrough_columns,
    get_passthrough_aliases,
    sanitize_text,
    restore_passthrough_columns,
)
from firmlink.llm.metric_join import REGION_WEIGHT, join_similar_sets
from firmlink.llm.runtime import Columns, checkpoint, map_chunks, with_computed
from firmlink.llm.texts import Texts
from firmlink.operators.components import connected_components
from firmlink.operators.joins import skew_join
from firmlink.operators.rows import union_all
from firmlink.scratch import temporary_tables


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (`words`) and minimum Jaccard similarity (`threshold`) for a match.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than `words` yields
    one shingle, and a text without words yields none. Shingles are compared by 64-bit hashes.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
        words = Texts.of(values).lowered().words
        hashes, _, offsets = words.windows(self.words)
        short_idx = np.flatnonzero((words.counts > 0) & (words.counts < self.words))
        short_hashes = np.zeros(len(short_idx), np.uint64)
        for pos in range(self.words - 1):
            has_word = words.counts[short_idx] > pos
            short_hashes[has_word] = (
                short_hashes[has_word] * GOLDEN_RATIO_64
                + words.hashes[words.offsets[short_idx[has_word]] + pos]
            )
        hashes = np.insert(hashes, offsets[short_idx], mix(short_hashes)).view(np.int64)
        offsets = offsets + np.searchsorted(short_idx, np.arange(len(offsets)))

        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes, offsets_to_segment_ids(offsets))
        return hashes[distinct_mask], lengths_to_offsets(
            segment_sum(distinct_mask, offsets)
        )


def find_similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    region_weight: int = REGION_WEIGHT,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for every row of `docs`.

    `component_id` is the smallest id in the document's connected component. `n_links` counts the
    other rows that it matches directly. No match is missed, regardless of group size.

    Texts that are null or have no words match nothing. Duplicate rows count like any other copies.
    A null id labels a component only if the component has no other id. Empty input gives empty
    output, and other columns are ignored.
    """
    grouped_df = _group_similar_rows(
        _with_row_keys(docs, doc_id, text), similarity, region_weight
    )
    return grouped_df.select(
        F.col("id").alias(doc_id),
        "n_shingles",
        F.coalesce("first.id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    region_weight: int = REGION_WEIGHT,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_similar_groups` group, with all its columns.

    Null ids sort last, and exactly one row is kept on a tie. Texts without words are all kept.
    """
    keyed_df = _with_row_keys(docs, doc_id, text)
    with temporary_tables(docs.sparkSession, keep_last=True):
        duplicates = checkpoint(
            _group_similar_rows(keyed_df, similarity, region_weight)
            .where("n_links > 0")
            .groupBy("row")
            .agg(
                F.expr("bool_or(row = first.row) AS stays"),
                F.count("*").alias("repeats"),
            )
            .where("NOT stays OR repeats > 1"),
            tied=F.count_if("stays"),
        )
    columns = get_passthrough_aliases(docs).values()
    deduped_df = keyed_df.join(duplicates.rows, "row", "left_anti").select(*columns)
    if duplicates.totals["tied"]:
        tied_df = skew_join(
            keyed_df, duplicates.rows.where("stays"), "row", "left_semi"
        )
        min_row = F.min_by(F.struct(*columns), F.to_json(F.struct(*columns))).alias(
            "least"
        )
        deduped_df = deduped_df.union(
            tied_df.groupBy("row").agg(min_row).select("least.*")
        )
    return restore_passthrough_columns(deduped_df, docs)


def _with_row_keys(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Select the passthrough columns, `id`, `text`, and a `row` key for each (id, text) pair."""
    df = docs.select(
        *alias_passthrough_columns(docs),
        F.col(doc_id).alias("id"),
        sanitize_text(text).alias("text"),
    )
    return df.withColumn("row", F.struct("id", F.xxhash64("id", "text").alias("hash")))


def _max_missing_shingles(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    scaled_missing = size * (threshold.denominator - threshold.numerator)
    return F.call_function("div", scaled_missing, F.lit(threshold.denominator))


def _group_similar_rows(
    df: DataFrame, similarity: SimilarityConfig, region_weight: int
) -> DataFrame:
    """Return (id, row, n_shingles, first, n_links); the last two may be null for unmatched rows."""
    sets_df = checkpoint(_prefilter_shingle_sets(df, similarity)).rows
    with temporary_tables(df.sparkSession, keep_last=True):
        components_df = _assign_class_components(
            sets_df.where("digest IS NOT NULL"), similarity.ratio, region_weight
        )
    representatives_df = components_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    labels_df = skew_join(components_df.drop("first"), representatives_df, "component")
    members_df = sets_df.drop("elements")
    return union_all(
        [skew_join(members_df, labels_df, "digest"), members_df.where("digest IS NULL")]
    )


def _assign_class_components(
    sets_df: DataFrame, threshold: Fraction, region_weight: int
) -> DataFrame:
    """Return (digest, first, component, n_links) for each equivalence class of identical sets."""
    classes_df = checkpoint(
        sets_df.groupBy("digest")
        .agg(
            F.expr("first(elements) AS elements"),
            F.expr("count(*) AS copies"),
            F.expr("min(struct(id IS NULL AS unnamed, id, row)) AS first"),
        )
        .withColumn("size", F.size("elements").cast("long"))
        .withColumn("node", F.monotonically_increasing_id())
    ).rows
    links_df = checkpoint(
        join_similar_sets(
            _assign_regions(classes_df, threshold), threshold, region_weight
        )
    ).rows

    edges_df = (
        links_df.where("node != leader")
        .selectExpr("node AS src", "leader AS dst")
        .distinct()
    )
    return checkpoint(
        classes_df.drop("elements")
        .join(connected_components(edges_df).drop("size"), "node", "left")
        .join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .selectExpr(
            "digest",
            "first",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    ).rows


def _prefilter_shingle_sets(df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (id, row, n_shingles, digest, elements), with a digest only for sets that may match.

    A hash-based sample of the shingles, consistent across documents, is enough to rule out most
    sets. The sampling rate is twice the fraction that can be missing from a similar set. It affects
    the cost but not the result.
    """
    threshold = similarity.ratio
    max_sampled_hash = min(int(2 * (1 - threshold) * 2**64), 2**64 - 1)

    def sample_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = similarity.shingles(batch["text"])
        is_sampled = shingles.view(np.uint64) <= max_sampled_hash
        row_hashes = np.repeat(
            batch["hash"].to_numpy(), segment_sum(is_sampled, offsets)
        )
        return {"shingle": shingles[is_sampled], "hash": row_hashes}

    def build_candidate_sets(values: pa.Array) -> Columns:
        texts, unique_counts = values.flatten()
        shingles, offsets = similarity.shingles(texts)
        sizes = np.diff(offsets)
        max_overlap = sizes - unique_counts.to_numpy()
        is_candidate = (sizes > 0) & (
            max_overlap * threshold.denominator >= sizes * threshold.numerator
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end]) if needs_digest else None
            for (start, end), needs_digest in zip(
                pairwise(offsets), is_candidate, strict=True
            )
        ]
        elements = to_list_array(
            shingles[np.repeat(is_candidate, sizes)],
            lengths_to_offsets(sizes * is_candidate),
        )
        return {"n_shingles": sizes, "digest": digests, "elements": elements}

    unique_counts_df = checkpoint(
        map_chunks(
            df.select("row.hash", "text"), "shingle long, hash long", sample_shingles
        )
        .groupBy("shingle")
        .agg(F.expr("min(hash) AS hash"), F.expr("count(*) AS holders"))
        .where("holders = 1")
        .groupBy("hash")
        .count()
    ).rows
    joined_df = df.select("id", "row", "row.hash", "text").join(
        unique_counts_df, "hash", "left"
    )
    input_col = F.struct("text", F.coalesce("count", F.lit(0)).alias("own"))
    sets_df = with_computed(
        joined_df,
        input_col,
        "n_shingles long, digest binary, elements array<long>",
        build_candidate_sets,
    )
    return sets_df.select("id", "row", "n_shingles", "digest", "elements")


def _assign_regions(classes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a region to each set in a candidate block, producing input for `join_similar_sets`."""
    postings_df = classes_df.select("node", F.explode("elements").alias("shingle"))
    shared_shingles_df = postings_df.groupBy("shingle").count().where("count > 1")
    sorted_sets_df = checkpoint(
        skew_join(postings_df, shared_shingles_df, "shingle")
        .repartition("node")
        .groupBy("node")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(count, shingle))).shingle AS elements"
            )
        )
        .join(classes_df.select("node", "size", "copies"), "node")
        .withColumn(
            "prefix",
            _max_missing_shingles(F.col("size"), threshold)
            + 1
            - F.expr("size - size(elements)"),
        )
        .where("prefix > 0")
    ).rows
    prefixes_df = sorted_sets_df.selectExpr(
        "node", "explode(slice(elements, 1, int(prefix))) AS shingle"
    )
    blocks_df = prefixes_df.groupBy("shingle").agg(
        F.expr("bit_xor(xxhash64(node)) AS circle"),
        F.expr("min(node) AS hub"),
        F.expr("count(*) AS n"),
    )
    memberships_df = (
        skew_join(prefixes_df, blocks_df.where("n > 1"), "shingle")
        .drop("shingle")
        .distinct()
    )
    memberships_df = checkpoint(memberships_df).rows
    edges_df = memberships_df.where("node != hub").selectExpr(
        "node AS src", "hub AS dst"
    )
    regions_df = connected_components(edges_df.distinct()).selectExpr(
        "node", "component AS region"
    )
    node_blocks_df = memberships_df.groupBy("node").agg(
        F.expr("sort_array(collect_list(circle)) AS circles"),
        F.expr("sum(n) AS circle_sizes"),
    )
    return sorted_sets_df.join(regions_df.join(node_blocks_df, "node"), "node")
