"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its
output is written to Parquet before the next stage reads it. All stages except the last preserve
their input columns. `sf_dir` is the directory containing `documents.parquet` and `labels.parquet`.

Null text is treated as empty, rows with null ids or sources are kept, and empty input produces
empty output. Extra columns are passed through to the last stage regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm import queries
from firmlink.llm.columns import (
    alias_passthrough_columns,
    get_passthrough_aliases,
    restore_passthrough_columns,
)
from firmlink.llm.jaccard import SimilarityConfig, drop_near_duplicates
from firmlink.llm.mixing import Mixer, word_count
from firmlink.llm.packing import pack_pieces
from firmlink.llm.runtime import checkpoint
from firmlink.scratch import discard, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below the toxicity threshold. Duplicate rows are kept or dropped together."""
    labels = queries.read_table(spark, sf_dir, "labels")
    scored = queries.with_toxicity(
        docs.select(*alias_passthrough_columns(docs), "doc_id", "text"), labels
    )
    return restore_passthrough_columns(
        scored.where(F.col("score") < queries.TOXICITY_THRESHOLD), docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in each document with placeholders and recompute `n_chars`."""
    redacted = queries.fit_standard_pii_model(spark).redact(docs)
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight into shuffled shards, using each up to three times."""
    aliased_docs = docs.select(*alias_passthrough_columns(docs))
    aliases = get_passthrough_aliases(docs)
    mixer = Mixer(
        aliased_docs, word_count(aliases["text"]), aliases["source"], aliases["doc_id"]
    )
    return restore_passthrough_columns(
        mixer.mix(queries.get_standard_allocations(mixer)), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and sequence position of each chunk of each document occurrence."""
    return pack_pieces(queries.tokenize_into_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, deleting each intermediate table once it has been consumed."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_checkpoints = []
    for _, stage in STAGES:
        with temporary_tables(spark, keep_last=True):
            result = checkpoint(stage(spark, docs, sf_dir))
        discard(previous_checkpoints)
        docs, previous_checkpoints = result.rows, [result]
    return docs
