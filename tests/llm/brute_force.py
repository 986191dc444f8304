"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction

from tokenizers import Tokenizer

from keyloom.llm.corpus import BYTE_VOCABULARY, get_tokenizer_path
from tests.llm.corpora import in_order


@functools.cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@functools.cache
def token_bytes(text: str | None, vocabulary: str = BYTE_VOCABULARY) -> bytes:
    ids = [*_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids, 0]
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_pieces(records: list[tuple], max_tokens: int) -> list[tuple]:
    pieces = []
    for doc_id, text in records:
        ids = token_bytes(text)
        bounds = [0, *reversed(range(len(ids) // 4, 0, -max_tokens))]
        for piece_index, (start, end) in enumerate(itertools.pairwise(bounds)):
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[4 * start : 4 * end])
            )
    return in_order(pieces)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {()}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def duplicate_groups(
    records: list[tuple], width: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in records}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, b), overlap in overlaps.items():
        if b not in clusters[a] and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in shingle_sets
    )


def find_rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    keyword_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def best_segmentation(
    word: str, piece_log_probs: dict[str, float], byte_log_prob: float
) -> tuple[int, int]:
    """Return the minimum cost, in millionths of a nat, and the fewest tokens that achieve it."""
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        candidates = [
            (
                best[start][0] + round(-1e6 * piece_log_probs[word[start:end]]),
                best[start][1] + 1,
            )
            for start in range(max(0, end - 20), end)
            if word[start:end] in piece_log_probs
        ]
        if word[end - 1] not in piece_log_probs:
            num_bytes = len(word[end - 1].encode())
            candidates.append(
                (
                    best[-1][0] + num_bytes * round(-1e6 * byte_log_prob),
                    best[-1][1] + num_bytes,
                )
            )
        best.append(min(candidates))
    return best[-1]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def letter_runs(text: str | None) -> list[str]:
    return re.findall("[a-z\u00c0-\u00ff]+", (text or "").encode().lower().decode())


def spelling_groups(occurrences: list[str], min_letters: int = 5) -> list[tuple]:
    """Group spelling variants by trying every single-character edit between similar-length words."""
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if len(w) >= min_letters and n >= 3
    }
    alphabet = set("".join(counts))
    length_counts = Counter(map(len, counts))
    neighbors = {word: set() for word in counts}
    for word in counts:
        replacements = ["", *(alphabet if length_counts[len(word)] > 1 else ())]
        for i, replacement in itertools.product(range(len(word)), replacements):
            if (
                candidate := word[:i] + replacement + word[i + 1 :]
            ) in counts and candidate != word:
                neighbors[word].add(candidate)
                neighbors[candidate].add(word)
    top_neighbors = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts.get(neighbor, 0) >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def periodic_runs(words: list, min_words: int = 24) -> list[tuple[int, int, int]]:
    """Return ``(start, period, length)`` for every run by trying each period at each word."""
    min_periods = {}
    for period in range(1, len(words) // 3 + 1):
        match_mask = bytes(left == right for left, right in zip(words, words[period:]))
        for match in re.finditer(b"\1+", match_mask):
            if len(match[0]) + period >= max(min_words, 3 * period):
                min_periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        (start, period, length) for (start, length), period in min_periods.items()
    )


def summarize_periodic_runs(words: list[str]) -> tuple:
    runs = periodic_runs(words)
    dropped_indices = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    run_stats = [
        (start, length, period, 1000 * length // period)
        for start, period, length in runs
    ]
    top_run = max(
        run_stats, key=lambda run: Fraction(run[1], run[2]), default=[None] * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, period, length in runs
    )
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    return len(runs), *top_run, sha256(serialized_runs), sha256(collapsed_text)


def split_on_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def log_likelihood(
    text: str, examples: list[str], order: int, min_context: int
) -> float:
    """Return per-character log-likelihood under an interpolated Witten-Bell model of the examples."""

    def extract_ngrams(string: str) -> list[tuple[str, str]]:
        padded = "\x02" * order + string + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    next_char_counts = defaultdict(Counter)
    for context, character in itertools.chain.from_iterable(
        map(extract_ngrams, examples)
    ):
        for backoff in range(order + 1):
            next_char_counts[context[backoff:]][character] += 1
    total = 0.0
    for context, character in extract_ngrams(text):
        prob = 1 / 0x110000
        for backoff in reversed(range(order + 1)):
            if (counts := next_char_counts[context[backoff:]]).total() >= min_context:
                prob = (counts[character] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total += math.log(prob)
    return total / (len(text) + 1)


def contamination(records: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    """Return ``(doc_id, n_words, n_hit, item_ids)`` by looking up every benchmark n-gram."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = defaultdict(set)
    for row, words in enumerate(tokenize(text) for _, text in records):
        for offset, width in itertools.product(range(len(words)), range(1, window + 1)):
            ngram_index[words[offset : offset + width]].add((row, offset))
    hits = defaultdict(set)
    matched_item_ids = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window, 0) + 1):
            for row, offset in ngram_index.get(words[start : start + window], ()):
                hits[row].update(range(offset, offset + min(window, len(words))))
                matched_item_ids[row].add(str(item_id))
    return in_order(
        (doc_id, len(tokenize(text)), len(hits[row]), sorted(matched_item_ids[row]))
        for row, (doc_id, text) in enumerate(records)
    )
