"""Extract the main text of web pages by removing boilerplate repeated across pages of a host.

Each page is tokenized into a stream of tag names and visible words. A suffix array over a host's
concatenated streams gives, for every token, the number of distinct pages containing the long
substrings around it. `segments` partitions that array across tasks by content, so hosts of any size
are processed in full. Blocks covered by these repeats are dropped, and unique runs are retained.

Repetition alone cannot distinguish a one-off advert or user comment from the article, or a
frequently quoted sentence from a footer. Where a page has semantic markup, that markup therefore
determines which thresholds apply.

A notice may be common in one section of a host but rare overall. A section is the set of pages that
share a URL path prefix or a template. If an otherwise retained block could be boilerplate within a
section, that section is indexed separately and evaluated with the same relative thresholds.

Parsing is the most expensive step. A first pass over a page produces its tokens and a text-free
outline, which is enough to identify the ambiguous sections. A second pass extracts the text.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import (
    to_binary_array,
    run_start_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from firmlink.llm.columns import (
    alias_passthrough_columns,
    get_passthrough_aliases,
    sanitize_text,
    restore_passthrough_columns,
)
from firmlink.llm.html_blocks import Block, Zone, parse_blocks
from firmlink.llm.runtime import Columns, checkpoint, map_whole_groups, with_computed
from firmlink.llm.segments import KEY_SEGMENTS, WindowConfig, find_shared_segments
from firmlink.llm.suffixes import (
    long_suffix_mask,
    build_suffix_array,
    append_end_markers,
)
from firmlink.llm.texts import Texts
from firmlink.operators.joins import skew_join
from firmlink.scratch import temporary_tables

_REPEATS_TYPE = "array<struct<start: long, end: long, pages: long>>"
_OUTLINE_SCHEMA = "names array<long>, zone int, extents array<struct<start: int, end: int, length: int>>"

# A token range: (start, end, page count) for a repeat, or (start, end, text length) for a block.
_Range = tuple[int, int, int]


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying a block as boilerplate.

    Attributes:
        min_tokens: Minimum length of a repeated substring, in tokens.
        covered: Fraction of a block's words that repeated substrings must cover.
        unmarked_share: Fraction of the host's pages that must contain them, for unmarked blocks.
        edge_pages: Page count sufficient for blocks before the first or after the last unique one.
        article_share: Fraction of pages required for blocks marked up as part of an article.
        article_pages: Minimum page count for blocks inside an article, or within a section.
        use_markup: If false, treat all blocks as unmarked and classify them by repetition alone.
    """

    min_tokens: int = 16
    covered: float = 0.8
    unmarked_share: float = 0.2
    edge_pages: int = 3
    article_share: float = 0.6
    article_pages: int = 5
    use_markup: bool = True

    def pages_needed(
        self, zone: Zone, host_pages: int, n_copies: int, at_edge: bool
    ) -> int:
        """Return the minimum page count at which a block is classified as boilerplate.

        The page itself may be duplicated, so the threshold is at least twice its number of copies.
        """
        if zone == Zone.ARTICLE:
            return max(
                self.article_pages,
                math.ceil(self.article_share * host_pages),
                2 * n_copies,
            )
        threshold = math.ceil(self.unmarked_share * host_pages)
        return max(
            min(threshold, self.edge_pages) if at_edge else threshold, 2 * n_copies
        )


def extract_host(url: Column) -> Column:
    """Extract the lowercase host of a URL without user info or port, or null if there is none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    url_col: str = "url",
    html_col: str = "html",
    key_segments: int = KEY_SEGMENTS,
) -> DataFrame:
    """Add a `text` column with each page's article blocks, one per line, parsed from the full HTML.

    Also adds `n_repeated_blocks`, the number of blocks dropped as repeats, and `n_marked_blocks`,
    the number of unique blocks dropped because the markup places them outside the article.

    Null HTML yields an empty string. Pages without a host are not compared with other pages. Rows
    with identical URL and HTML count as one page, and each receives that page's result. Empty input
    yields empty output. Other columns pass through unless an added column has the same name.
    """
    keyed_df = _with_page_keys(pages, url_col, html_col)
    with temporary_tables(pages.sparkSession, keep_last=True):
        outlines_df = _find_repeats_with_outlines(keyed_df, rules, key_segments)
    with temporary_tables(pages.sparkSession, keep_last=True):
        sections_df = _find_section_repeats(keyed_df, outlines_df, rules, key_segments)
    repeats_df = outlines_df.where("repeats IS NOT NULL").select(
        "stream", "repeats", "host_pages"
    )
    source_html = sanitize_text(get_passthrough_aliases(pages)[html_col]).alias("html")
    extracted_df = with_computed(
        keyed_df.join(repeats_df, "stream", "left").join(sections_df, "stream", "left"),
        F.struct(source_html, "repeats", "host_pages", "sections"),
        "text string, n_repeated_blocks long, n_marked_blocks long",
        partial(_extract_text_batch, rules),
    )
    output_cols = ("text", "n_repeated_blocks", "n_marked_blocks")
    return restore_passthrough_columns(
        extracted_df, pages, **{name: F.col(name) for name in output_cols}
    )


def _with_page_keys(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    host = extract_host(F.col(url_col).cast("string"))
    stream_id = F.xxhash64(url_col, html_col)
    return pages.select(
        *alias_passthrough_columns(pages),
        stream_id.alias("stream"),
        F.when(host.isNull(), stream_id).otherwise(F.xxhash64(host)).alias("scope"),
        F.regexp_extract(sanitize_text(url_col), "//[^/?#]*([^?#]*)", 1).alias("path"),
        sanitize_text(html_col).alias("html"),
    )


def _find_repeats_with_outlines(
    rows: DataFrame, rules: BoilerplateRules, key_segments: int
) -> DataFrame:
    """Return each page's repeats, if any (see `find_repeated_runs`), along with its outline.

    The outline holds the section hashes (`names`), the main `zone` and that zone's block `extents`.
    """
    parsed_df = with_computed(
        rows,
        F.struct("path", "html"),
        f"symbols binary, {_OUTLINE_SCHEMA}",
        partial(_build_outlines, rules),
    ).select("stream", "scope", "symbols", "names", "zone", "extents")
    return checkpoint(_with_repeats(parsed_df, rules.min_tokens, key_segments)).rows


def _find_section_repeats(
    rows: DataFrame, outlines_df: DataFrame, rules: BoilerplateRules, key_segments: int
) -> DataFrame:
    """Find repeats within the sections that could affect a page's extracted text.

    Returns (stream, sections), where `sections` lists each section's `repeats` and `size`.
    """
    exploded_df = with_computed(
        outlines_df,
        F.struct("zone", "extents", "repeats", "host_pages"),
        "size_in_doubt long",
        partial(_get_ambiguous_sizes, rules),
    ).select("stream", "scope", "host_pages", "size_in_doubt", F.posexplode("names"))
    section_id = F.xxhash64("scope", "col").alias("section")
    members_df = exploded_df.select(
        "stream", "host_pages", "size_in_doubt", "pos", section_id
    )
    members_df = checkpoint(members_df).rows
    max_size = F.expr("least(max(size_in_doubt), max(host_pages) - 1) AS largest")
    sizes_df = members_df.groupBy("section").agg(F.count("*").alias("size"), max_size)
    ambiguous_df = sizes_df.where(f"size BETWEEN {rules.article_pages} AND largest")
    # Deduplicate nested path prefixes of equal size, since they contain the same pages.
    selected_df = checkpoint(
        skew_join(members_df, ambiguous_df, "section")
        .groupBy("stream", "size", F.expr("pos > 0 AS is_folder"))
        .agg(F.min("section").alias("scope"))
        .selectExpr("stream AS page", "scope", "xxhash64(stream, scope) AS stream")
    ).rows
    section_pages_df = rows.selectExpr("stream AS page", "html").join(
        selected_df, "page"
    )
    runs_df = find_repeated_runs(section_pages_df, rules.min_tokens, key_segments).join(
        selected_df, "stream"
    )
    sections_agg = F.expr(
        "collect_list(struct(repeats, host_pages AS size)) AS sections"
    )
    return checkpoint(
        runs_df.groupBy("page").agg(sections_agg).toDF("stream", "sections")
    ).rows


def find_repeated_runs(
    rows: DataFrame, min_tokens: int, key_segments: int = KEY_SEGMENTS
) -> DataFrame:
    """Return (stream, repeats, host_pages) for pages that share a long substring with another page.

    Input rows are (stream, scope, html). A repeat (start, end, pages) is a token range in which
    every substring of `min_tokens` tokens occurs on `pages` distinct pages of the host.
    """
    parsed_df = with_computed(
        rows, F.col("html"), "symbols binary", partial(_encode_pages, min_tokens)
    )
    runs_df = _with_repeats(
        parsed_df.select("stream", "scope", "symbols"), min_tokens, key_segments
    )
    repeats_df = runs_df.where("repeats IS NOT NULL").select(
        "stream", "repeats", "host_pages"
    )
    return checkpoint(repeats_df).rows


def _with_repeats(
    parsed_df: DataFrame, min_tokens: int, key_segments: int
) -> DataFrame:
    """Return one row per stream, replacing `symbols` with `repeats` (or null) and `host_pages`."""
    windows = WindowConfig(min_tokens, anchor=min(4, min_tokens), width=2)
    parsed_checkpoint = checkpoint(parsed_df, compression="zstd")
    symbols_df = parsed_checkpoint.rows.select("stream", "scope", "symbols")
    segments_df = find_shared_segments(symbols_df, windows, key_segments)
    distinct_pages_df = checkpoint(
        parsed_checkpoint.rows.drop("symbols").dropDuplicates(["stream"])
    ).rows
    parsed_checkpoint.discard()

    # Before indexing, aggregate pages with identical segments for a key into one weighted row.
    multi_segment_df = (
        segments_df.where("NOT alone")
        .groupBy("key", "stream")
        .agg(F.sort_array(F.collect_set("symbols")).alias("segments"))
    )
    single_segment_df = segments_df.where("alone").select("key", F.array("symbols"))
    counts_df = map_whole_groups(
        multi_segment_df.drop("stream")
        .union(single_segment_df)
        .groupBy("key", "segments")
        .count(),
        "key",
        "key long, symbols binary, first long, last long, pages long",
        partial(_count_pages, windows),
        chunk_bytes=256 << 10,
    )
    digest = F.xxhash64("key", "symbols").alias("digest")
    counts_df = checkpoint(counts_df.select(digest, "first", "last", "pages")).rows

    repeat = F.expr(
        f"struct(start + first AS start, start + last + {min_tokens} AS end, pages)"
    )
    repeats_df = (
        skew_join(segments_df.select(digest, "stream", "start"), counts_df, "digest")
        .groupBy("stream")
        .agg(F.collect_set(repeat).cast(_REPEATS_TYPE).alias("repeats"))
    )
    sizes_df = distinct_pages_df.groupBy("scope").agg(F.count("*").alias("host_pages"))
    return skew_join(distinct_pages_df, sizes_df, "scope").join(
        repeats_df, "stream", "left"
    )


def tokenize_page(html: str, min_tokens: int) -> str:
    """Return a page's tokens as a space-separated string.

    The end is padded with `min_tokens // 2` tokens so that short footers can match as repeats.
    """
    return _serialize_blocks(parse_blocks(html), min_tokens)


def _serialize_blocks(blocks: list[Block], min_tokens: int) -> str:
    parts = (" <".join(["", *block.tags]) + " " + block.text for block in blocks)
    return "".join(parts) + " <" * (min_tokens // 2)


def _hash_tokens(tokenized_pages: list[str]) -> pa.Array:
    """Hash each token to 16 bits. A collision can extend a repeat by a token but not create one."""
    tokens = Texts.of(pa.array(tokenized_pages, pa.string())).words
    return to_binary_array(tokens.hashes.astype("<u2"), tokens.offsets)


def _encode_pages(min_tokens: int, pages: pa.Array) -> Columns:
    return {
        "symbols": _hash_tokens(
            [tokenize_page(page, min_tokens) for page in pages.to_pylist()]
        )
    }


def _build_outlines(rules: BoilerplateRules, pages: pa.Array) -> Columns:
    tokenized_pages = []
    section_hashes = []
    zones = []
    extents = []
    for path, html in _arrow_to_python(pages):
        blocks = parse_blocks(html)
        (zone, main_indices), all_extents = _find_main_zone(
            blocks, rules.use_markup
        ), _get_block_extents(blocks)
        tokenized_pages.append(_serialize_blocks(blocks, rules.min_tokens))
        section_hashes.append(
            _hash_sections(blocks[: main_indices[0] + 1] if main_indices else [], path)
        )
        zones.append(int(zone))
        extents.append([all_extents[i] for i in main_indices])
    return {
        "symbols": _hash_tokens(tokenized_pages),
        "names": section_hashes,
        "zone": zones,
        "extents": extents,
    }


def _count_pages(windows: WindowConfig, holdings: pa.RecordBatch) -> Columns:
    """Find each segment's runs of windows, `first` to `last`, that occur on multiple `pages`."""
    segments = holdings["segments"].flatten()
    row_ids = offsets_to_segment_ids(
        lengths_to_offsets(holdings["segments"].value_lengths().to_numpy())
    )
    keys = holdings["key"].to_numpy()[row_ids]
    symbols, offsets = windows.symbols(segments)
    # Give each key a disjoint symbol range to prevent matches between hosts in the same chunk.
    alphabet_offsets = np.cumsum(run_start_mask(keys)) << 16
    text, offsets = append_end_markers(
        symbols + np.repeat(alphabet_offsets, np.diff(offsets)), offsets
    )

    is_window = long_suffix_mask(offsets, windows.length)
    positions, intervals = build_suffix_array(text, windows.length).intervals(
        is_window, windows.length
    )
    interval_ids = offsets_to_segment_ids(intervals)
    segment_ids = offsets_to_segment_ids(offsets)
    occurrences = np.sort(interval_ids << 32 | row_ids[segment_ids[positions]])
    occurrences = occurrences[run_start_mask(occurrences)]
    page_counts = np.zeros(len(text), np.int64)
    weights = holdings["count"].to_numpy()[occurrences & 0xFFFFFFFF]
    page_counts[positions] = np.bincount(occurrences >> 32, weights)[interval_ids]

    segment_codes = segments.dictionary_encode().indices.to_numpy()
    is_first_copy = np.zeros(len(segments), bool)
    is_first_copy[
        np.unique(alphabet_offsets << 16 | segment_codes, return_index=True)[1]
    ] = True
    runs = run_offsets(page_counts)
    output_mask = (page_counts[runs[:-1]] > 1) & is_first_copy[segment_ids[runs[:-1]]]
    starts = runs[:-1][output_mask]
    ends = runs[1:][output_mask]
    run_segment_ids = segment_ids[starts]
    return {
        "key": keys[run_segment_ids],
        "symbols": segments.take(run_segment_ids),
        "first": starts - offsets[run_segment_ids],
        "last": ends - 1 - offsets[run_segment_ids],
        "pages": page_counts[starts],
    }


def _get_ambiguous_sizes(rules: BoilerplateRules, pages: pa.Array) -> Columns:
    sizes = [
        _Page(
            rules, Zone(zone), range(len(extents)), extents, repeats, host_pages
        ).size_in_doubt()
        for zone, extents, repeats, host_pages in _arrow_to_python(pages)
    ]
    return {"size_in_doubt": sizes}


def _extract_text_batch(rules: BoilerplateRules, pages: pa.Array) -> Columns:
    texts, repeated_counts, marked_counts = [], [], []
    for html, repeats, host_pages, sections in _arrow_to_python(pages):
        blocks = parse_blocks(html)
        zone, main_indices = _find_main_zone(blocks, rules.use_markup)
        page = _Page(
            rules, zone, main_indices, _get_block_extents(blocks), repeats, host_pages
        )
        article_indices = page.article(sections)
        texts.append("\n".join(blocks[i].text for i in article_indices))
        marked_counts.append(page.unique_outside())
        repeated_counts.append(len(blocks) - len(article_indices) - marked_counts[-1])
    return {
        "text": texts,
        "n_repeated_blocks": repeated_counts,
        "n_marked_blocks": marked_counts,
    }


def _arrow_to_python(values: pa.Array) -> list:
    """Convert Arrow values column by column. Structs become tuples and null lists become empty."""
    if pa.types.is_struct(values.type):
        return list(zip(*map(_arrow_to_python, values.flatten()), strict=True))
    if pa.types.is_list(values.type):
        items = _arrow_to_python(values.flatten())
        lengths = values.value_lengths().fill_null(0).to_numpy()
        return [
            items[start:end]
            for start, end in pairwise(lengths_to_offsets(lengths).tolist())
        ]
    if pa.types.is_integer(values.type) and not values.null_count:
        return values.to_numpy().tolist()
    return values.to_pylist()


def _find_main_zone(blocks: list[Block], use_markup: bool) -> tuple[Zone, list[int]]:
    """Return the zone containing a page's article and the indices of the blocks in that zone."""
    zones = [block.zone if use_markup else Zone.UNMARKED for block in blocks]
    main_zone = max([Zone.UNMARKED, *zones])
    # A page's only h1 belongs to the article even if it falls outside the main zone.
    h1_indices = [i for i, block in enumerate(blocks) if "h1" in block.tags]
    if len(h1_indices) == 1 and zones[h1_indices[0]] != Zone.FURNITURE:
        zones[h1_indices[0]] = main_zone
    return main_zone, [i for i, zone in enumerate(zones) if zone == main_zone]


def _get_block_extents(blocks: list[Block]) -> list[_Range]:
    """Return (start token offset, end token offset, character length) for each block's text."""
    extents, end = [], 0
    for text, _, tags in blocks:
        start = end + len(tags)
        end = start + text.count(" ") + 1
        extents.append((start, end, len(text)))
    return extents


def _hash_sections(leading_blocks: list[Block], path: str) -> list[int]:
    """Hash the page template (the tags leading up to the main zone), then each URL path prefix."""
    template = " ".join(
        dict.fromkeys(tag for block in leading_blocks for tag in block.tags)
    )
    digests = [blake2b(template.encode()).digest()]
    prefix_hasher = blake2b()
    for directory in path.split("/")[1:-1]:
        prefix_hasher.update(f"/{directory}".encode())
        digests.append(prefix_hasher.digest())
    return [int.from_bytes(digest[:8], signed=True) for digest in digests]


class _Page:
    """Boilerplate classifier for the blocks of one page.

    Attributes:
        inside: Indices of the blocks in the main `zone`.
        spreads: Number of pages each block occurs on.
        kept: Indices of the blocks retained after host-level filtering.
    """

    def __init__(
        self,
        rules: BoilerplateRules,
        zone: Zone,
        main_indices: Sequence[int],
        extents: list[_Range],
        repeats: list[_Range],
        host_pages: int | None,
    ) -> None:
        self.rules = rules
        self.zone = zone
        self.inside = main_indices
        self.extents = extents
        self.host_pages = host_pages if repeats else 1
        self.spreads = _get_block_page_counts(extents, repeats, rules.covered)
        self.kept = self._spared(main_indices)

    def size_in_doubt(self) -> int:
        """Return an upper bound on the section size at which a retained block could be boilerplate.

        A larger section cannot reach the threshold even if it contains every page with that block.
        """
        rules = self.rules
        max_page_count = max((self.spreads[i] for i in self.kept), default=0)
        min_fraction = (
            rules.article_share if self.zone == Zone.ARTICLE else rules.unmarked_share
        )
        if max_page_count < rules.article_pages:
            return 0
        return (
            math.ceil(max_page_count / min_fraction)
            if min_fraction
            else self.host_pages
        )

    def article(self, sections: Iterable[tuple[list[_Range], int]]) -> list[int]:
        """Return the indices of retained blocks that are not boilerplate in any of `sections`.

        Each section is a (repeats, size) pair.
        """
        boilerplate_indices = set()
        for repeats, size in sections:
            page_counts = _get_block_page_counts(
                self.extents, repeats, self.rules.covered
            )
            _, body_threshold = self._pages_needed(self.inside, page_counts, size)
            threshold = max(body_threshold, self.rules.article_pages)
            boilerplate_indices.update(
                i for i in self.kept if page_counts[i] >= threshold
            )
        if not boilerplate_indices:
            return self.kept
        retained_indices = self._spared(
            [i for i in self.inside if i not in boilerplate_indices]
        )
        return sorted({*self.kept} & {*retained_indices})

    def unique_outside(self) -> int:
        return self.spreads.count(1) - sum(self.spreads[i] == 1 for i in self.inside)

    def _spared(self, indices: Sequence[int]) -> list[int]:
        edge_threshold, body_threshold = self._pages_needed(
            indices, self.spreads, self.host_pages
        )
        unique_positions = [
            pos for pos, i in enumerate(indices) if self.spreads[i] < edge_threshold
        ]
        body_indices = (
            indices[unique_positions[0] : unique_positions[-1] + 1]
            if unique_positions
            else []
        )
        return [i for i in body_indices if self.spreads[i] < body_threshold]

    def _pages_needed(
        self, indices: Sequence[int], page_counts: list[int], size: int
    ) -> tuple[int, int]:
        """Return the (edge, body) page-count thresholds for boilerplate among `size` pages."""
        block_stats = [(self.extents[i][2], page_counts[i]) for i in indices]
        get_threshold = partial(self.rules.pages_needed, self.zone, size)
        initial_threshold = get_threshold(
            min((count for _, count in block_stats), default=1), at_edge=False
        )
        n_copies = _count_page_copies(
            [
                b
                for b in block_stats
                if self.zone == Zone.ARTICLE or b[1] < initial_threshold
            ]
        )
        return get_threshold(n_copies, at_edge=True), get_threshold(
            n_copies, at_edge=False
        )


def _count_page_copies(block_stats: list[tuple[int, int]]) -> int:
    """Estimate a page's number of copies as the length-weighted median page count of its blocks.

    `block_stats` holds one (text length, page count) pair per block.
    """
    remaining = sum(length for length, _ in block_stats) / 2
    for length, page_count in sorted(block_stats, key=itemgetter(1)):
        if (remaining := remaining - length) <= 0:
            return page_count
    return 1


def _get_block_page_counts(
    extents: list[_Range], repeats: list[_Range], min_coverage: float
) -> list[int]:
    """Return the page count of each block.

    This is the largest n such that repeats on at least n pages cover `min_coverage` of its words.
    """
    token_page_counts = [1] * (extents[-1][1] if extents else 0)
    for start, end, count in sorted(repeats, key=itemgetter(2)):
        token_page_counts[start:end] = [count] * (end - start)
    counts_by_block = (
        sorted(token_page_counts[start:end]) for start, end, _ in extents
    )
    return [
        counts[-math.ceil(min_coverage * len(counts))] for counts in counts_by_block
    ]
