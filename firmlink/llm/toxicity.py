"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on tagged tokens. With only document-level labels, the tags are inferred: a token
in a toxic document is tagged if it has a cue, a word or prefix that is rare in clean documents.
"""

import pickle
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlink.llm import crf
from firmlink.llm.arrays import (
    run_start_mask,
    coverage_mask,
    mix,
    offsets_to_segment_ids,
    find_true_runs,
    to_span_list_array,
    segment_sum,
)
from firmlink.llm.columns import sanitize_text
from firmlink.llm.fitting import fit_logistic, sigmoid
from firmlink.llm.runtime import Columns, checkpoint, ship_library, with_computed
from firmlink.llm.texts import Spans, Texts, hash_spans
from firmlink.operators.rows import union_all

SAMPLE_DOCUMENTS = 3_000
SAMPLE_BYTES = 5 << 20
PREFIX_BYTES = range(3, 11)

MIN_FEATURE_OCCURRENCES = 2
MIN_CUE_LIFT = 8.0
MIN_CUE_EVIDENCE = 8.0
MIN_CUE_GAIN = 2.0


@dataclass(frozen=True)
class _Tokens:
    """Alphanumeric tokens of a batch of texts. words[t] is the vocabulary index of token t."""

    texts: Texts
    spans: Spans
    words: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "_Tokens":
        texts = Texts.of(values)
        data = texts.data
        token_mask = (
            texts.lowered().between("a", "z") | texts.between("0", "9") | (data >= 0x80)
        )
        # Exclude non-ASCII punctuation and symbols: U+0080 to U+00BF, and U+2000 to U+2FFF.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            token_mask[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
        spans = texts.runs(token_mask)
        words = spans.strings(token_mask).dictionary_encode()

        vocab = Texts.of(pc.utf8_lower(words.dictionary))
        starts = vocab.offsets[:-1]
        lengths = np.diff(vocab.offsets)
        features = np.zeros((len(vocab), 1 + len(PREFIX_BYTES)), np.uint64)
        features[:, 0] = mix(hash_spans(vocab.data, starts, lengths))
        for column, size in enumerate(PREFIX_BYTES, 1):
            word_ids = np.flatnonzero(lengths >= size)
            features[word_ids, column] = hash_spans(
                vocab.data, starts[word_ids], np.full(len(word_ids), size)
            )
        return cls(texts, spans, words.indices.to_numpy(), features)

    def code_points(
        self, token_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte `positions` to code point offsets within each token's text."""
        continuation_bytes = np.flatnonzero(~self.texts.begins_character)
        text_starts = self.texts.offsets[
            np.searchsorted(self.spans.offsets, token_indices, "right") - 1
        ]
        skipped = np.searchsorted(continuation_bytes, positions) - np.searchsorted(
            continuation_bytes, text_starts
        )
        return positions - text_starts - skipped


def _lookup_feature_indices(vocab: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return each feature's index in the sorted `vocab`, or 0 if it is unknown."""
    indices = np.minimum(np.searchsorted(vocab, features), len(vocab) - 1)
    return np.where(vocab[indices] == features, indices, 0)


def _compute_calibration_features(
    marginals: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a saturating count and the density of high-confidence toxic tokens per document.

    Neither grows with length alone, so many small marginals do not make a long text score as toxic.
    """
    soft_count = segment_sum(marginals**2, offsets)
    return np.column_stack(
        [np.tanh(soft_count / 2), np.log1p(100 * soft_count / (np.diff(offsets) + 50))]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic token tagger with a logistic `calibration` that maps its marginals to a score."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float
    calibration: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `score`, the probability that each document is toxic, and its `toxic_spans`.

        A span is a run of tokens that each have a toxic probability above 0.5, as (start, end) in
        code points, end exclusive. Only the text is used. A null text is treated as empty and gets
        the lowest score. Duplicate rows and nulls in other columns pass through, empty input gives
        empty output, and input columns with the same name as an output column are replaced.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "score double, toxic_spans array<struct<start: long, end: long>>"
        return with_computed(
            docs,
            sanitize_text(text_col),
            schema,
            lambda texts: model.value.tag(texts),
            chunk_bytes=2 << 20,
        )

    def tag(self, values: pa.Array) -> Columns:
        """Compute the `score` and `toxic_spans` columns for a batch of texts."""
        tokens = _Tokens.of(values)
        marginals = self.marginals(tokens)
        offsets = tokens.spans.offsets
        logits = (
            _compute_calibration_features(marginals, offsets) @ self.calibration[:-1]
            + self.calibration[-1]
        )
        run_starts, run_ends, run_offsets = find_true_runs(marginals > 0.5, offsets)
        starts = tokens.code_points(run_starts, tokens.spans.starts[run_starts])
        ends = tokens.code_points(run_starts, tokens.spans.ends[run_ends - 1])
        return {
            "score": sigmoid(logits),
            "toxic_spans": to_span_list_array(starts, ends, run_offsets),
        }

    def marginals(self, tokens: _Tokens) -> np.ndarray:
        emissions = (
            self.weights[_lookup_feature_indices(self.features, tokens.features)].sum(
                axis=1
            )
            + self.bias
        )
        return crf.forward_backward(
            emissions[tokens.words], self.coupling, tokens.spans.offsets
        )[0]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    spans: str | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on the documents whose `label_col` in `labels` is 1 (toxic) or 0 (clean).

    `spans` may name a column of `labels` with the toxic (start, end) spans; otherwise they are
    inferred. For each class, up to `sample_documents` distinct, untruncated texts totalling at most
    `sample_bytes` are sampled by text hash; texts over a tenth of that budget are skipped. Rows
    with a null id, label or text are excluded, a text with both labels counts as toxic, and the
    empty text is always a clean example. Without toxic examples, the model scores every text near 0.
    """
    spans_expr = F.col(spans) if spans else F.lit(None)
    valid_labels = labels.select(
        F.col(id_col).alias("id"),
        F.col(label_col).cast("int").alias("label"),
        spans_expr.cast("array<struct<start: long, end: long>>").alias("spans"),
    ).where("label IN (0, 1)")
    texts = docs.select(
        F.col(id_col).alias("id"), F.make_valid_utf8(text_col).alias("text")
    )
    toxic_prior = valid_labels.selectExpr(
        "(count_if(label = 1) + 1) / (count(*) + 2)"
    ).first()[0]

    def fit(sample: pa.Table) -> pa.Table:
        ordered = sample.sort_by("draw").combine_chunks().to_batches()[0]
        is_toxic = ordered["label"].to_numpy() == 1
        model = _fit_sample(
            ordered["text"], is_toxic, ordered["spans"] if spans else None, toxic_prior
        )
        return pa.table({"model": [pickle.dumps(model)]})

    ship_library(docs.sparkSession)
    empty_text = docs.sparkSession.range(1).selectExpr("'' AS text", "0 AS label")
    sample = union_all(
        [_draw_sample(texts, valid_labels, sample_documents, sample_bytes), empty_text]
    )
    ((model,),) = sample.groupBy().applyInArrow(fit, "model binary").collect()
    return pickle.loads(model)


def _fit_sample(
    texts: pa.Array, is_toxic: np.ndarray, spans: pa.Array | None, toxic_prior: float
) -> ToxicityModel:
    """Fit a model calibrated for a corpus whose fraction of toxic documents is `toxic_prior`."""
    tokens = _Tokens.of(texts)
    vocab, doc_word_pairs = _find_frequent_features(tokens)
    feature_ids = _lookup_feature_indices(vocab, tokens.features)
    if spans is None:
        has_cue = np.isin(
            feature_ids, _select_cue_features(feature_ids, doc_word_pairs, is_toxic)
        ).any(axis=1)
        tags = (
            has_cue[tokens.words]
            & is_toxic[offsets_to_segment_ids(tokens.spans.offsets)]
        )
    else:
        tags = _label_tokens_from_spans(tokens, spans)
    weights, bias, coupling = crf.fit(
        feature_ids, tokens.words, tags, tokens.spans.offsets, ridge=0.1, iterations=40
    )

    # Reweight the sample to match the class distribution of the corpus.
    class_weights = np.where(
        is_toxic,
        toxic_prior / max(is_toxic.sum(), 1),
        (1 - toxic_prior) / (~is_toxic).sum(),
    )
    sample_weights = len(is_toxic) * class_weights
    tagger = ToxicityModel(vocab, weights, bias, coupling, np.zeros(0))
    doc_features = _compute_calibration_features(
        tagger.marginals(tokens), tokens.spans.offsets
    )
    return replace(
        tagger,
        calibration=fit_logistic(doc_features, is_toxic, sample_weights, ridge=0.1),
    )


def _draw_sample(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample (draw, text, label, spans) rows. Selection shuffles hashes and lengths, not texts."""
    hashed = texts.where("text IS NOT NULL").withColumn("draw", F.xxhash64("text"))
    examples = checkpoint(
        hashed.select("id", "draw", F.octet_length("text").alias("bytes"))
        .where(F.col("bytes") <= max_bytes // 10)
        .join(labels, "id")
        .groupBy("draw", "bytes")
        .agg(F.max(F.struct("label", "id", "spans")).alias("example"))
        .select("draw", "bytes", "example.*")
    ).rows
    class_dfs = (examples.where(F.col("label") == label) for label in (0, 1))
    selected = (
        union_all(df.orderBy("draw").limit(max_documents) for df in class_dfs)
        .withColumn(
            "filled", F.sum("bytes").over(Window.partitionBy("label").orderBy("draw"))
        )
        .where(F.col("filled") <= max_bytes)
    )
    sample = hashed.join(F.broadcast(selected), ["id", "draw"]).dropDuplicates(["draw"])
    return sample.select("draw", "text", "label", "spans")


def _find_frequent_features(
    tokens: _Tokens,
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Return the sorted frequent features, including 0, and the distinct (document, word) pairs.

    A feature is counted once for each distinct (document, word) pair whose word has it.
    """
    pairs = np.sort(offsets_to_segment_ids(tokens.spans.offsets) << 32 | tokens.words)
    doc_ids, word_ids = (
        ids.astype(np.int32) for ids in np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
    )
    doc_freq = np.bincount(word_ids, minlength=len(tokens.features))
    frequent = [np.zeros(1, np.uint64)]
    for column in tokens.features.T:
        features, feature_ids = np.unique(column, return_inverse=True)
        frequent.append(
            features[np.bincount(feature_ids, doc_freq) >= MIN_FEATURE_OCCURRENCES]
        )
    return np.unique(np.concatenate(frequent)), (doc_ids, word_ids)


def _select_cue_features(
    feature_ids: np.ndarray,
    doc_word_pairs: tuple[np.ndarray, np.ndarray],
    is_toxic: np.ndarray,
) -> list[int]:
    """Select the features that best distinguish toxic documents from clean ones.

    A candidate must occur much more often in toxic documents than in clean ones. Candidates are
    then selected greedily, halving a document's weight for each occurrence of a selected cue.
    This excludes rare words that only co-occur with a toxic term by chance.
    """
    doc_ids, word_ids = doc_word_pairs
    num_features = int(feature_ids.max(initial=0)) + 1

    def count_features(word_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(word_ids, weights, len(feature_ids))
        return np.bincount(
            feature_ids.ravel(), word_counts.repeat(feature_ids.shape[1]), num_features
        )

    n_toxic = count_features(word_ids, is_toxic[doc_ids])
    n_clean = count_features(word_ids, ~is_toxic[doc_ids])
    base_rate = (is_toxic[doc_ids].sum() + 1) / (len(doc_ids) + 2)
    toxic_rate = (n_toxic + 1e-9) / (n_toxic + n_clean + 2e-9)
    evidence = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    has_min_lift = n_toxic * (1 - base_rate) >= MIN_CUE_LIFT * n_clean * base_rate
    is_candidate = (
        has_min_lift & (evidence >= MIN_CUE_EVIDENCE) & (np.arange(num_features) > 0)
    )
    gain_per_occurrence = is_candidate * evidence / np.maximum(n_toxic, 1)

    is_eligible = is_toxic[doc_ids] & is_candidate[feature_ids].any(axis=1)[word_ids]
    doc_ids, word_ids = doc_ids[is_eligible], word_ids[is_eligible]
    cues, doc_weights = [], np.ones(len(is_toxic))
    while (
        gains := gain_per_occurrence * count_features(word_ids, doc_weights[doc_ids])
    ).max() >= MIN_CUE_GAIN:
        cues.append(int(gains.argmax()))
        has_cue = (feature_ids[word_ids] == cues[-1]).any(axis=1)
        np.divide.at(doc_weights, doc_ids[has_cue], 2)
        doc_ids, word_ids = doc_ids[~has_cue], word_ids[~has_cue]
    return cues


def _label_tokens_from_spans(tokens: _Tokens, spans: pa.Array) -> np.ndarray:
    """Return a mask of the tokens that overlap one of their text's spans."""
    token_indices = np.arange(len(tokens.words))
    token_doc_keys = offsets_to_segment_ids(tokens.spans.offsets) << 32
    token_starts = token_doc_keys + tokens.code_points(
        token_indices, tokens.spans.starts
    )
    token_ends = token_doc_keys + tokens.code_points(token_indices, tokens.spans.ends)
    span_doc_keys = pc.list_parent_indices(spans).to_numpy().astype(np.int64) << 32
    span_starts, span_ends = (
        span_doc_keys + b.fill_null(0).to_numpy() for b in spans.flatten().flatten()
    )
    start_idx = np.searchsorted(token_ends, span_starts, "right")
    end_idx = np.searchsorted(token_starts, span_ends)
    return coverage_mask(start_idx, np.maximum(start_idx, end_idx), len(token_indices))
