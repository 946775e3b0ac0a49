"""Predefined corpus jobs with production settings that read a directory of Parquet tables.

The tables are `documents`, `labels`, `pages` and `embeddings`. Tokenizer files are loaded from the
directory set in the TOKENIZER_DIR environment variable.
"""

import os
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm.html_extraction import extract_main_text
from firmlink.llm.jaccard import SimilarityConfig, find_similar_groups
from firmlink.llm.mixing import Mixer, SourceAllocation, Source, word_count
from firmlink.llm.packing import pack_pieces
from firmlink.llm.pii import PiiModel, fit_pii
from firmlink.llm.pii_examples import generate_synthetic_examples
from firmlink.llm.quality import REPETITIVE, TOO_SHORT, check_quality
from firmlink.llm.runtime import checkpoint
from firmlink.llm.substring_dedup import remove_repeats
from firmlink.llm.token_counts import count_tokens
from firmlink.llm.tokenizing import split_into_chunks, tokenize
from firmlink.llm.top_k import top_inner_products
from firmlink.llm.toxicity import fit_toxicity

HOLDOUT_PREDICATE = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def fit_standard_pii_model(spark: SparkSession) -> PiiModel:
    return fit_pii(generate_synthetic_examples(spark))


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `score` and `toxic_spans` using a model trained on the labels outside the holdout set."""
    return fit_toxicity(docs, labels.where(f"NOT {HOLDOUT_PREDICATE}")).score(docs)


def get_standard_allocations(mixer: Mixer) -> dict[Source, SourceAllocation]:
    """Weight sources 1, 2, 3, 1, ... in name order, with at most three passes over each."""
    return mixer.shares(dict(zip(mixer.sizes, cycle(SOURCE_WEIGHTS))), max_passes=3)


def tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of at most 1,024 token ids, each with a CRC-32 of its ids."""
    tokenized = tokenize(docs, get_tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return split_into_chunks(tokenized, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those flagged `certain`."""
    pii_df = fit_standard_pii_model(spark).find(read_table(spark, sf_dir, "documents"))

    def format_spans_sql(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    return pii_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pii, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({format_spans_sql('filter(pii, s -> s.certain)')}, 256) AS base_sha256",
        f"{format_spans_sql('pii')} AS spans",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, predicted label and toxic spans."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return with_toxicity(docs, labels).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}) AS predicted",
        "concat_ws(',', transform(toxic_spans, s -> s.start || ':' || s.end)) AS toxic_spans",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and words sampled into the mix."""
    docs = read_table(spark, sf_dir, "documents")
    row_no = F.monotonically_increasing_id().alias("row_no")
    size = word_count("text").alias("size")
    doc_sizes = checkpoint(docs.select(row_no, "doc_id", "source", size)).rows
    mixer = Mixer(doc_sizes, F.col("size"))
    allocations = get_standard_allocations(mixer)
    sampled_sizes = (
        mixer.mix(allocations).groupBy("row_no").agg(F.sum("size").alias("taken"))
    )
    targets = pa.table(
        {
            "name": pa.array(allocations.keys(), pa.string()),
            "source_size": pa.array(
                [allocation.size for allocation in allocations.values()], pa.int64()
            ),
            "target": pa.array(
                [float(allocation.target) for allocation in allocations.values()],
                pa.float64(),
            ),
        }
    )
    return (
        doc_sizes.join(
            F.broadcast(spark.createDataFrame(targets)), F.expr("source <=> name")
        )
        .join(sampled_sizes, "row_no", "left")
        .fillna(0, "taken")
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens using unigram segmentation with a 32,000-piece vocabulary."""
    docs = read_table(spark, sf_dir, "documents")
    return count_tokens(docs, get_tokenizer_path("piece_bpe_32k.model")).select(
        "doc_id", "n_tokens"
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 4-word shingles, near-duplicate group and links at 0.85 similarity."""
    docs = read_table(spark, sf_dir, "documents")
    return find_similar_groups(docs, SimilarityConfig(words=4, threshold=0.85))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text, its length, and the number of dropped blocks by reason."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_repeated_blocks",
        "n_marked_blocks",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return each document's removal counts and output digest."""
    return remove_repeats(
        read_table(spark, sf_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for each vector whose id is a multiple of 50.

    Components are first quantized to integers, in steps of 1/256.
    """
    # `floor` returns a long. Doubles that would overflow a long are already whole numbers.
    quantized_sql = """transform(embedding, x -> CASE
        WHEN abs(x) < 1e15 THEN double(floor(256 * double(x)))
        WHEN abs(x) < double('inf') THEN 256 * double(x) END)"""
    vectors = read_table(spark, sf_dir, "embeddings").selectExpr(
        "vec_id", f"{quantized_sql} AS vector"
    )
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return five quality metrics per document, a too-short-or-repetitive flag, and `kept`."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = check_quality(
        read_table(spark, sf_dir, "documents"), report=metric_names
    )
    base_failed = TOO_SHORT.broken(F.col) | REPETITIVE.broken(F.col)
    return quality_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 1,024 tokens and return their positions."""
    pieces = tokenize_into_pieces(read_table(spark, sf_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


JOBS = (
    page_texts,
    quality_verdicts,
    toxicity_scores,
    similar_documents,
    repeated_passages,
    personal_data,
    token_counts,
    source_mix,
    packed_pieces,
    nearest_vectors,
)
