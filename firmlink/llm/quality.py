"""Rule-based quality filtering as a short-circuit cascade.

A document is kept if it passes every rule, so rule order affects only the cost. Each rule's cost
and rejection rate are profiled on a sample. The cascade then starts with the rule that rejects
the most documents per second, and later rules evaluate only the remaining documents.
"""

import math
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    coverage_mask,
    offsets_to_segment_ids,
    segment_sum,
)
from firmlink.llm.columns import sanitize_text
from firmlink.llm.runtime import Columns, map_chunks, with_computed
from firmlink.llm.texts import Texts

SAMPLE_ROWS = 4_000
REPEAT_WORDS = 5
SYMBOLS = b"#*$%&|<>"


def _find_duplicate_hash_pairs(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that chain together the duplicate hashes within each text."""
    keys = hashes + text_ids.astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~run_start_mask(keys[order]))
    return order[duplicate_idx - 1], order[duplicate_idx]


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    lines = texts.runs(texts.data != ord("\n"))
    has_word = np.logical_or.reduceat(texts.in_word, lines.starts)
    text_ids = offsets_to_segment_ids(lines.offsets)[has_word]
    _, duplicate_idx = _find_duplicate_hash_pairs(lines.hashes[has_word], text_ids)
    return np.bincount(text_ids[duplicate_idx], minlength=len(texts))


def _count_repeated_words(texts: Texts) -> np.ndarray:
    hashes, ngram_starts, offsets = texts.words.windows(REPEAT_WORDS)
    repeat_starts = ngram_starts[
        np.concatenate(
            _find_duplicate_hash_pairs(hashes, offsets_to_segment_ids(offsets))
        )
    ]
    is_repeated = coverage_mask(
        repeat_starts, repeat_starts + REPEAT_WORDS, len(texts.words.starts)
    )
    return segment_sum(is_repeated, texts.words.offsets)


def _count_letters(texts: Texts) -> np.ndarray:
    """Count the ASCII letters and all non-ASCII characters in each text."""
    return texts.count(
        texts.between("a", "z") | texts.between("A", "Z") | (texts.data >= 0xC0)
    )


MEASURES: Mapping[str, Callable[[Texts], np.ndarray]] = {
    "n_words": lambda texts: texts.words.counts,
    "word_chars": lambda texts: texts.count(texts.in_word & texts.begins_character),
    "n_symbols": lambda texts: texts.count(
        np.any([texts.data == s for s in SYMBOLS], axis=0)
    ),
    "n_letters": _count_letters,
    "n_capitals": lambda texts: texts.count(texts.between("A", "Z")),
    "n_lines": lambda texts: texts.runs(texts.data != ord("\n")).counts,
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a metric in `MEASURES`, either absolute or as a percentage of `per`."""

    name: str
    measure: str
    per: str | None = None
    least: int = 0
    most: int | None = None

    def broken(self, get_metric: Callable):
        """Flag rows that violate the rule. `get_metric` maps a name to an array or Column."""
        value, scale = get_metric(self.measure), 1
        if self.per:
            value, scale = 100 * value, get_metric(self.per)
        too_low = value < self.least * scale
        return too_low if self.most is None else too_low | (value > self.most * scale)


TOO_SHORT = Rule("too_short", "n_words", least=10)
REPETITIVE = Rule("repetitive", "n_repeat_words", per="n_words", most=20)
STANDARD_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", most=30),
    Rule("symbols", "n_symbols", per="n_words", most=10),
    Rule("word_length", "word_chars", per="n_words", least=200, most=1500),
    Rule("few_letters", "n_letters", per="word_chars", least=60),
    Rule("shouting", "n_capitals", per="n_letters", most=50),
)


class _CascadeState:
    """Tracks which texts in a batch have not been rejected yet and caches their metrics."""

    def __init__(self, texts: Texts) -> None:
        self.alive = np.ones(len(texts), bool)
        self._texts = texts
        self._held = np.arange(len(texts))
        self._known: dict[str, np.ndarray] = {}

    def measure(self, name: str) -> np.ndarray:
        """Return the metric for each text, or 0 for texts rejected before it was computed."""
        if name not in self._known:
            if not (is_active := self.alive[self._held]).all():
                self._texts, self._held = (
                    self._texts.where(is_active),
                    self._held[is_active],
                )
            self._known[name] = np.zeros(len(self.alive), np.int64)
            self._known[name][self._held] = MEASURES[name](self._texts)
        return self._known[name]

    def reject(self, rule: Rule) -> np.ndarray:
        rejected = self.alive & rule.broken(self.measure)
        self.alive &= ~rejected
        return rejected


def run_cascade(
    cascade: Sequence[Rule], report: Sequence[str], values: pa.Array
) -> Columns:
    """Apply the rules in order to a batch of texts and return the `check_quality` columns."""
    state = _CascadeState(Texts.of(values))
    metrics = {name: state.measure(name) for name in report}
    rejected_by = np.full(len(values), None)
    for rule in cascade:
        rejected_by[state.reject(rule)] = rule.name
    return metrics | {"kept": state.alive, "rejected_by": rejected_by}


def order_rules_by_cost(
    costs: Sequence[float], failure_counts: Mapping[frozenset[int], int]
) -> list[int]:
    """Return rule indices, greedily ordered by additional rejections per unit cost.

    `failure_counts` maps each set of failed rules to its number of sampled documents.
    """
    order = []
    remaining = sorted(range(len(costs)), key=costs.__getitem__)
    while remaining:
        rejections = Counter()
        for failed_rules, doc_count in failure_counts.items():
            if failed_rules.isdisjoint(order):
                rejections.update(dict.fromkeys(failed_rules, doc_count))
        order.append(
            max(remaining, key=lambda rule: rejections[rule] / max(costs[rule], 1e-9))
        )
        remaining.remove(order[-1])
    return order


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Order the rules to minimize cost by profiling each on about `sample_rows` documents."""

    def profile_rules(batch: pa.RecordBatch) -> Columns:
        seconds_per_doc, failure_masks = [], []
        for rule in rules:
            start_time = time.thread_time()
            failure_masks.append(_CascadeState(Texts.of(batch[0])).reject(rule))
            seconds_per_doc.append((time.thread_time() - start_time) / len(batch))
        failed_rules_by_doc = [
            np.flatnonzero(row).tolist() for row in np.transpose(failure_masks)
        ]
        return {
            "broken": failed_rules_by_doc,
            "seconds": [seconds_per_doc] * len(batch),
        }

    if len(rules) < 2:
        return list(rules)
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    schema = "broken array<int>, seconds array<double>"
    profile_rows = (
        map_chunks(sample.select(sanitize_text(text_col)), schema, profile_rules)
        .groupBy("broken")
        .agg(
            F.count("*").alias("documents"),
            F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules)))).alias(
                "seconds"
            ),
        )
        .collect()
    )
    costs = [
        math.fsum(row.seconds[i] for row in profile_rows) for i in range(len(rules))
    ]
    order = order_rules_by_cost(
        costs, {frozenset(row.broken): row.documents for row in profile_rows}
    )
    return [rules[i] for i in order]


def check_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = (),
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the metrics in `report`, which are computed for every row.

    `kept` does not depend on the sample. `rejected_by` names the first rule in the cascade that a
    document fails, so it may vary between runs for documents that fail several.

    Each row is evaluated independently on its full text, so duplicate rows and nulls in other
    columns pass through. Null text is treated as empty, empty input gives empty output, and output
    columns replace input columns of the same name. Lines and word n-grams are compared by 64-bit
    hashes.
    """
    apply_rules = partial(
        run_cascade, plan_cascade(docs, rules, text_col, sample_rows), report
    )
    schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean, rejected_by string"]
    )
    return with_computed(docs, sanitize_text(text_col), schema, apply_rules)
