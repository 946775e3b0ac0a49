"""Synthetic test documents, and a helper to read the input tables as tuples."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = [
    onset + rime
    for onset in "bdfgklmnprstv"
    for rime in ("a", "e", "i", "o", "ü", "an")
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"bin block bytes candidates count doc draw group hash id ids item kept key level".split(),
    *"n_tokens name offset pass_no piece pii rank removed repeats row scope score".split(),
    *"sequence_id shard size spans start stream symbols traces uses".split(),
    "odd.`name",
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate random pseudo-words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with newly generated ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng.random(), 2).replace(" ", "x")
    return " ".join(words)


VERY_LONG_TEXT = generate_text("long", 100_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "ünï 🚀 \0 中文 文 é",
    "a" * 5_000,
    VERY_LONG_TEXT,
]
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    *[(1, generate_text("repeated row", 60))] * 2,
    (2, generate_text("one text of an id", 60)),
    (2, generate_text("another text of it", 60)),
    (None, generate_text("no id", 60)),
    (None, None),
    (-(2**63), generate_text("least id", 60)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the conflicting columns that are still present with their original values."""
    table = df.toArrow()
    present_columns = set(CONFLICTING_COLUMNS) & set(table.column_names)
    return {
        name
        for name in present_columns
        if table[name].to_pylist() == ["own"] * len(table)
    }


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
