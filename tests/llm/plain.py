"""Naive pure-Python reference implementations used to verify the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from operator import mul

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def certain_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value: str) -> bool:
        luhn_terms = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return (
            12 <= len(luhn_terms) <= 19
            and sum(t - 9 * (t > 9) for t in luhn_terms) % 10 == 0
        )

    pii_detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_LOWER))
    return {
        tuple(tokens[i : i + size])
        for i in range(max(1, len(tokens) - size + 1))
        if tokens
    }


def find_near_duplicate_groups(
    docs: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    """Return (id, shingle count, component, degree) per (id, text), using all-pairs Jaccard."""
    shingle_sets = [shingles(text, shingle_size) for _, text in docs]
    groups = [{n} for n in range(len(docs))]
    degrees = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and min_size * threshold.denominator >= max_size * threshold.numerator
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if (
                overlap * threshold.denominator
                >= (min_size + max_size - overlap) * threshold.numerator
            ):
                degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
                if groups[a] is not groups[b]:
                    merged_group = groups[a] | groups[b]
                    for member in merged_group:
                        groups[member] = merged_group
    ids = [doc_id for doc_id, _ in docs]
    component_ids = [
        min((ids[n] for n in group if ids[n] is not None), default=None)
        for group in groups
    ]
    return list(zip(ids, map(len, shingle_sets), component_ids, degrees, strict=True))


def deduplicate_substrings(
    docs: list[tuple], window_size: int
) -> dict[int, tuple[list[tuple], bytes]]:
    """Return the removed byte ranges and the remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if data[i : i + window_size] in seen:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
            seen.add(data[i : i + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            b
            for b, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
    return results


def pages_per_token(streams: list[list[str]], ngram_size: int) -> list[list[int]]:
    """Return, for each token, the maximum document frequency of any n-gram covering it."""
    inverted_index = defaultdict(set)
    for stream_id, stream in enumerate(streams):
        for i in range(len(stream) - ngram_size + 1):
            inverted_index[tuple(stream[i : i + ngram_size])].add(stream_id)
    page_counts = [[1] * len(stream) for stream in streams]
    for stream, counts in zip(streams, page_counts, strict=True):
        for i in range(len(stream) - ngram_size + 1):
            num_pages = len(inverted_index[tuple(stream[i : i + ngram_size])])
            counts[i : i + ngram_size] = [
                max(num_pages, prev) for prev in counts[i : i + ngram_size]
            ]
    return page_counts


def compute_target_sizes(sizes: dict, weights: dict) -> dict:
    """Allocate the total size by weight, redistributing any excess over three passes per source."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[s] for s in uncapped
        )
        targets = {
            source: Fraction(remaining * weights[source], total_weight)
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def top_inner_products(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    """Return each query's top-k (query id, rank, vector id, score) from (id, vector) rows."""
    hits = []
    for query_id in dict(queries):
        query_vectors = [query for n, query in queries if n == query_id]
        scores = [
            (sum(map(mul, q, v)), n)
            for q in query_vectors
            for n, v in vectors
            if n != query_id
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        hits += [(query_id, rank, n, score) for rank, (score, n) in enumerate(top_k, 1)]
    return hits


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Return the load of each bin after best-fit decreasing packing."""
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        if candidates := [load for load in bin_loads if load + size <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += size
        else:
            bin_loads.append(size)
    return bin_loads


def sequence_lengths(placements: Iterable[tuple]) -> list[int]:
    """Return sequence lengths, asserting that (sequence, offset, length) chunks are contiguous."""
    end_offsets = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())
