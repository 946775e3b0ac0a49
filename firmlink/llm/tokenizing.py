"""Tokenize documents and split their token ids into chunks that fit the sequence length."""

import json
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmlink.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from firmlink.llm.columns import sanitize_text
from firmlink.llm.runtime import Columns, with_computed
from firmlink.llm.texts import Texts

ID_TYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization regex, and the bytes its alphabet maps to themselves.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_PLAIN_WORD_PATTERN = r"^ [!-~\x{C0}-\x{24F}][\n -\x{24F}]{0,80}$"


class TextEncoder:
    """Encodes text with a Hugging Face `tokenizers` tokenizer, without adding special tokens.

    A plain byte-level BPE tokenizer never merges across the space that begins a word. For these
    tokenizers, each distinct word in a batch is encoded only once, and Latin-script words use
    tiktoken's much faster implementation of the same merges.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._merger = None
        if self._is_plain_byte_level():
            non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
            codepoint_to_byte = {
                256 + i: byte for i, byte in enumerate(non_printable_bytes)
            }
            ranks = {
                token.translate(codepoint_to_byte).encode("latin-1"): rank
                for token, rank in self._tokenizer.get_vocab().items()
                if token not in self._added
            }
            self._merger = tiktoken.Encoding(
                "merges",
                pat_str=BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._merger is None:
            return self._encode_each(values)
        texts = Texts.of(values)
        spaces = np.flatnonzero(texts.data[:-1] == ord(" "))
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[spaces[~_WHITESPACE_LEAD_BYTE_MASK[texts.data[spaces + 1]]]] = True
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(texts.data, word_offsets)
            .view(pa.string())
            .dictionary_encode()
        )

        ids, starts, lengths = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        offsets = lengths_to_offsets(lengths[word_indices])[
            np.searchsorted(word_offsets, texts.offsets)
        ]
        return ids[concat_ranges(starts[word_indices], lengths[word_indices])], offsets

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        plain_words = Texts.of(words.filter(is_plain))
        plain_ids = self._merger.encode_to_numpy(
            plain_words.data.tobytes().decode(), disallowed_special=()
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[plain_ids]), plain_words.offsets
        )
        fallback_ids, fallback_offsets = self._encode_each(
            words.filter(pc.invert(is_plain))
        )

        offsets = np.concatenate([offsets[:-1], fallback_offsets + len(plain_ids)])
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return (
            np.concatenate([plain_ids, fallback_ids]),
            offsets[positions],
            np.diff(offsets)[positions],
        )

    def _encode_each(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(t, add_special_tokens=False).ids
            for t in values.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _is_plain_byte_level(self) -> bool:
        """Check whether splitting on `BYTE_LEVEL_SPLIT` and merging by lowest id is equivalent."""
        config = json.loads(self._tokenizer.to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        if (
            config["normalizer"]
            or (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or (pre_tokenizer["add_prefix_space"], pre_tokenizer["use_regex"])
            != (False, True)
            or any(map(model.get, unsupported_options))
            or any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
            or any(" " in token for token in self._added)
        ):
            return False
        merged_tokens = ["".join(pair) for pair in model["merges"]]
        ranks = [model["vocab"][token] for token in merged_tokens]
        return (
            ranks == sorted(set(ranks))
            and len(model["vocab"].keys() - self._added) == 256 + len(merged_tokens)
            and all(
                len(self._tokenizer.model.tokenize(token)) == 1
                for token in merged_tokens
            )
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def tokenize(
    docs: DataFrame, tokenizer_file: str, eos_id: int, text_col: str = "text"
) -> DataFrame:
    """Add `ids`: each full text's token ids followed by `eos_id`, packed as little-endian uint32.

    Null text is treated as empty and yields only `eos_id`. An existing `ids` column is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def encode_batch(values: pa.Array) -> Columns:
        ids, offsets = _get_encoder(definition.value).encode(values)
        ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(ID_TYPE, copy=False)
        return {"ids": to_binary_array(ids_with_eos, offsets + np.arange(len(offsets)))}

    return with_computed(
        docs, sanitize_text(text_col), "ids binary", encode_batch, chunk_bytes=6 << 20
    )


def split_into_chunks(
    tokenized: DataFrame, max_tokens: int, doc_id: str = "doc_id"
) -> DataFrame:
    """Split each row's `ids` into chunks of `max_tokens` tokens.

    Return (doc_id, piece, start, length, ids). Only the first chunk may be shorter. `start` is the
    chunk's token offset within the document.
    """
    id_bytes = ID_TYPE.itemsize
    num_tokens_sql = f"(length(ids) div {id_bytes})"
    ends_sql = f"sequence(({num_tokens_sql} - 1) % {max_tokens} + 1, {num_tokens_sql}, {max_tokens})"
    bounds_sql = f"transform({ends_sql}, e -> struct(greatest(e - {max_tokens}, 0) AS start, e AS end))"
    chunks_sql = f"""transform({bounds_sql}, b -> struct(
        b.start AS start,
        b.end - b.start AS length,
        substring(ids, int({id_bytes} * b.start + 1), int({id_bytes} * (b.end - b.start))) AS ids))"""
    exploded = tokenized.select(
        doc_id, F.posexplode(F.expr(chunks_sql)).alias("piece", "cut")
    )
    return exploded.select(doc_id, "piece", "cut.*")
