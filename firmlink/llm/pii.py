"""Detect and redact PII with gradient-boosted trees over candidate spans.

High-recall generators propose overlapping spans. Boosted trees score each by its format and
context, and a calibrated threshold per kind selects the redactions. Well-formed email addresses,
IPv4 addresses, card numbers and international phone numbers are always selected.

The trees are compiled into a SQL expression, so detection and redaction run inside the JVM, row by
row, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.columns import (
    alias_passthrough_columns,
    get_passthrough_aliases,
    sanitize_text,
    restore_passthrough_columns,
)
from firmlink.llm.fitting import (
    Split,
    boost_trees,
    fit_logistic,
    sigmoid,
    tree_to_sql,
    predict_tree,
)
from firmlink.llm.pii_candidates import (
    FEATURES,
    KINDS,
    prefix_scan_sql,
    with_candidates,
)
from firmlink.operators.rows import with_column_once

SAMPLE_CANDIDATES = 50_000
NUM_TREES = 40
TREE_DEPTH = 4
TARGET_PRECISION = 0.98

_KIND_NAMES_SQL = "array(" + ", ".join(f"'{kind}'" for kind in KINDS) + ")"


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling and a probability threshold for each kind of PII."""

    trees: list[Split | float]
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    def find(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a `pii` column with the (kind, start, end, certain, probability) of each PII span.

        Offsets are code points into the full text, end exclusive. Spans are sorted by start and then
        in `KINDS` order. `certain` spans are always kept; a predicted span inside another is dropped.

        Rows are processed independently, so duplicate rows and nulls in other columns pass through.
        A null text has no spans, empty input gives empty output, and an existing `pii` column is
        overwritten.
        """
        sorted_spans_sql = """sort_array(transform(spans, s -> named_struct(
            'start', s.start, 'kind', s.kind, 'span', s))).span"""
        pii_sql = f"""transform({sorted_spans_sql}, s -> named_struct(
            'kind', {_KIND_NAMES_SQL}[s.kind], 'start', s.start, 'end', s.end,
            'certain', s.certain, 'probability', s.chance))"""
        pii_df = with_column_once(self._with_spans(docs, text), "pii", F.expr(pii_sql))
        return restore_passthrough_columns(pii_df, docs, pii=F.col("pii"))

    def redact(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace each span that `find` detects in `text` with a placeholder such as [EMAIL].

        Overlapping spans share one placeholder. A null text stays null; other columns pass through.
        """
        prev_end_sql = "coalesce(get(reached, n - 1), 0)"
        gap_sql = (
            f"string(substring(bytes, {prev_end_sql} + 1, s.low - {prev_end_sql}))"
        )
        placeholder_sql = f"'[' || upper({_KIND_NAMES_SQL}[s.kind]) || ']'"
        segments_sql = f"transform(spans, (s, n) -> if(s.low < {prev_end_sql}, '', {gap_sql} || {placeholder_sql}))"
        redacted_sql = f"concat_ws('', {segments_sql}) || string(substring(bytes, array_max(reached) + 1))"
        df = self._with_spans(docs, text)
        df = with_column_once(df, "bytes", F.col("text").cast("binary"))
        df = with_column_once(
            df, "reached", F.expr(prefix_scan_sql("spans.high", "greatest(x, y)"))
        )
        original = F.col(get_passthrough_aliases(docs)[text])
        result = F.when(F.size("spans") > 0, F.expr(redacted_sql)).otherwise(original)
        return restore_passthrough_columns(df, docs, **{text: result})

    def _with_spans(self, docs: DataFrame, text: str) -> DataFrame:
        """Return the passthrough columns, `text`, and selected `spans` sorted by start, longest first."""
        margin_sql = " + ".join(tree_to_sql(tree, "f") for tree in self.trees)
        probability_sql = (
            f"1 / (1 + exp(-({self.slope!r}D * ({margin_sql}) + {self.intercept!r}D)))"
        )
        probabilities_sql = (
            f"transform(candidates.features, f -> if(f IS NULL, 1D, {probability_sql}))"
        )
        scored_sql = f"""zip_with(candidates, {probabilities_sql}, (c, chance) -> named_struct(
            'start', c.start, 'shortness', -c.end, 'doubt', if(c.certain, -2D, -chance),
            'kind', c.kind, 'end', c.end, 'low', c.low, 'high', c.high,
            'certain', c.certain, 'chance', chance))"""
        thresholds_sql = ", ".join(f"{threshold!r}D" for threshold in self.thresholds)
        selected_sql = f"sort_array(filter({scored_sql}, s -> s.chance >= array({thresholds_sql})[s.kind]))"
        not_nested_sql = "s.end > coalesce(get(covered, n - 1), 0)"
        outermost_sql = f"filter(selected, (s, n) -> s.certain OR {not_nested_sql})"

        df = docs.select(
            *alias_passthrough_columns(docs), sanitize_text(text).alias("text")
        )
        df = with_column_once(with_candidates(df), "selected", F.expr(selected_sql))
        df = with_column_once(
            df, "covered", F.expr(prefix_scan_sql("selected.end", "greatest(x, y)"))
        )
        return with_column_once(df, "spans", F.expr(outermost_sql))


def fit_pii(
    examples_df: DataFrame,
    precision: float = TARGET_PRECISION,
    sample_candidates: int = SAMPLE_CANDIDATES,
) -> PiiModel:
    """Train on `examples_df` (text, spans), where spans lists every ground-truth (kind, start, end).

    Up to `sample_candidates` uncertain candidates are sampled by hash. Candidates from three
    quarters of the texts train the trees. The rest are held out to calibrate the probabilities and
    choose, per kind, the lowest threshold of at least 0.5 that reaches `precision`. Null spans are
    treated as empty, and a kind without positive examples gets only its `certain` spans.
    """
    label_sql = f"""coalesce(exists(spans, s ->
        s.kind = {_KIND_NAMES_SQL}[c.kind] AND s.start = c.start AND s.end = c.end), false) AS label"""
    sample = (
        with_candidates(
            examples_df.select(sanitize_text("text").alias("text"), "spans")
        )
        .selectExpr("xxhash64(text) AS draw", "spans", "explode_outer(candidates) AS c")
        .where("NOT c.certain")
        .selectExpr(
            "xxhash64(draw, c) AS draw", "draw % 4 = 0 AS held", label_sql, "c.features"
        )
        .orderBy("draw", "label")
        .limit(sample_candidates)
        .collect()
    )
    features = np.array([row.features for row in sample], np.int64).reshape(
        -1, len(FEATURES)
    )
    labels, is_holdout = (
        np.array([row[name] for row in sample], bool) for name in ("label", "held")
    )

    trees = boost_trees(
        features[~is_holdout], labels[~is_holdout], NUM_TREES, TREE_DEPTH
    )
    features, labels = features[is_holdout], labels[is_holdout]
    margins = sum(predict_tree(tree, features) for tree in trees)
    platt_params = fit_logistic(
        margins[:, None], labels, np.ones(len(labels)), ridge=1.0
    )
    slope, intercept = platt_params.tolist()
    probabilities = sigmoid(slope * margins + intercept)
    kind_masks = (
        features[:, list(FEATURES).index(f"is_{kind}")] == 1 for kind in KINDS
    )
    thresholds = tuple(
        _select_threshold(probabilities[mask], labels[mask], precision)
        for mask in kind_masks
    )
    return PiiModel(trees, slope, intercept, thresholds)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(0.5, 1, 0.01):
        if (predicted_positive := probabilities >= threshold).any() and labels[
            predicted_positive
        ].mean() >= precision:
            return float(threshold)
    return 1.0
