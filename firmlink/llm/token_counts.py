"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi algorithm then tracks
only the best score and its token count at each position, so no lattice or path is stored.
"""

import re
from collections.abc import Mapping
from functools import lru_cache
from heapq import merge
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from firmlink.llm.arrays import to_binary_array, segment_sum
from firmlink.llm.columns import sanitize_text
from firmlink.llm.runtime import Columns, with_computed
from firmlink.llm.texts import Texts

WORD_CACHE_SIZE = 1_000_000

# SentencePiece's whitespace marker, and its unknown-token penalty relative to the lowest score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramCounter(dict):
    """Maps words to token counts, computed on demand and cached for up to `WORD_CACHE_SIZE` words.

    Follows SentencePiece's rules: ties go to the segmentation with the longest last piece, and an
    out-of-vocabulary character is unknown. With `byte_fallback` it counts as one token per UTF-8
    byte; otherwise, consecutive unknown characters merge into one token. Scores are summed in
    double precision so that a word's count does not depend on how much text precedes it.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (1, min(scores.values()) - UNKNOWN_PENALTY, True)
        self._byte_fallback = byte_fallback
        has_multiword_pieces = any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in scores
        )
        self._pieces_span_words = has_multiword_pieces or not (
            SPACE_MARKER in scores or byte_fallback
        )

    def __missing__(self, word: str) -> int:
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        count = self.viterbi(word)
        if len(word) <= 32:
            self[word] = count
        return count

    def viterbi(self, text: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation of a normalized text."""
        # Matches are ordered by end position, longest first; ties keep the earlier match.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            unknown_matches = (
                (i, self._unknown)
                for i, c in enumerate(text)
                if c not in self._characters
            )
            matches = merge(matches, unknown_matches, key=itemgetter(0))
        best_scores = [-np.inf] * len(text) + [0.0]
        token_counts = [0] * (len(text) + 1)
        last_unknown_end = None
        for end, (length, score, is_unknown) in matches:
            if (score := best_scores[end - length] + score) > best_scores[end]:
                best_scores[end] = score
                token_counts[end] = token_counts[end - length] + 1
                if is_unknown and self._byte_fallback:
                    token_counts[end] += len(text[end].encode()) - 1
                elif is_unknown:
                    token_counts[end] -= last_unknown_end == end - 1
                    last_unknown_end = end
        return token_counts[len(text) - 1]

    def count(self, normalized_texts: list[str]) -> np.ndarray:
        """Count the tokens in each text.

        If no piece can cross a word boundary, each distinct word is segmented only once.
        """
        if self._pieces_span_words:
            return np.array([self.viterbi(text) for text in normalized_texts], np.int64)
        texts = Texts.of(pa.array(normalized_texts, pa.string()))
        first_byte, second_byte, third_byte = SPACE_MARKER.encode()
        spaces = np.flatnonzero(texts.data == first_byte)
        spaces = spaces[
            (texts.data[spaces + 1] == second_byte)
            & (texts.data[spaces + 2] == third_byte)
        ]
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[spaces[np.diff(spaces, prepend=0) != 3]] = is_boundary[
            texts.offsets
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(texts.data, word_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self.__getitem__, distinct_words), np.int64, len(distinct_words)
        )
        return segment_sum(
            counts[words.indices.to_numpy()],
            np.searchsorted(word_offsets, texts.offsets),
        )


@lru_cache(maxsize=1)
def _load_model(model: bytes) -> tuple[SentencePieceProcessor, UnigramCounter]:
    processor = SentencePieceProcessor(model_proto=model)
    piece_ids = range(processor.vocab_size())
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in piece_ids
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    return processor, UnigramCounter(
        scores, byte_fallback=any(map(processor.is_byte, piece_ids))
    )


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add `n_tokens`, the token count of each full text under unigram segmentation.

    `model_file` is a SentencePiece model, which supplies the normalization rules, vocabulary and
    scores. For a BPE model, the result is the count from a unigram encoder with the same
    vocabulary, which only approximates the count from the model's own encoder.

    Rows are counted independently, so duplicate rows and nulls in other columns pass through. Null
    or empty text has 0 tokens, and empty input produces empty output. An existing `n_tokens`
    column is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def count_batch(values: pa.Array) -> Columns:
        processor, counter = _load_model(model.value)
        return {
            "n_tokens": counter.count(
                [processor.normalize(t) for t in values.to_pylist()]
            )
        }

    return with_computed(
        docs, sanitize_text(text_col), "n_tokens long", count_batch, chunk_bytes=8 << 20
    )
