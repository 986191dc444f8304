"""Detect and redact credentials.

Three regex rules detect the obvious cases. Their matches also serve as labelled training data for
one automaton per kind, which learns the formats used in the corpus. Every other substring between
two delimiters is then scored by its log-likelihood ratio under a learned format versus a background
model of ordinary tokens. This catches keys that appear without a name, at any length and even
inside a URL. Neither pass over the corpus needs a shuffle.

    formats = learn_formats(extract_labelled_tokens(docs))
    clean = redact_secrets(docs, formats)
"""

from __future__ import annotations

import bisect
import functools
import itertools
import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from keyloom.concurrency import run_concurrently
from keyloom.llm import corpus
from keyloom.llm.automata import END_MARKER, Automaton
from keyloom.llm.batches import text_udf
from keyloom.sources.scratch import materialize

# Detection patterns by kind, in tie-breaking order. Group 1 captures the secret.
RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
MIN_SECRET_CHARS = 6
LEARNED = "learned"
PLACEHOLDER = "<redacted>"

# Any other character is a delimiter, next to which a credential may start or end.
_ALPHANUMERIC = frozenset(string.ascii_letters + string.digits)
# Characters allowed after the first character of a word or plain identifier.
_WORD_CHARACTERS = frozenset(string.ascii_lowercase + "_-")
_TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
# Non-secret tokens for the background model: identifiers, paths, long words and long numbers.
_ORDINARY_TOKEN_PATTERN = f"[{re.escape(_TOKEN_CHARACTERS)}]{{16,}}"
_UNSEEN_BITS, _LETTER_BITS, _DIGIT_BITS = map(
    math.log2, (len(_TOKEN_CHARACTERS), 26, 10)
)
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, format: string, bits: double>>"


class Span(NamedTuple):
    """A secret's code-point offsets and its best-matching format, if any."""

    kind: str
    start: int
    end: int
    format: str | None = None
    bits: float | None = None


@dataclass(frozen=True)
class SecretFormats:
    """One automaton per kind, plus the cost in bits of each character bigram in ordinary tokens."""

    automata: Mapping[str, Automaton]
    ordinary: Mapping[str, float]
    min_bits: float

    def score(self, token: str) -> tuple[str | None, float | None]:
        """Return a token's most likely format and its gain in bits over the background model."""
        costs = (
            (automaton.bits(token), kind) for kind, automaton in self.automata.items()
        )
        cost, kind = min(costs, default=(math.inf, None))
        return (
            (None, None)
            if cost == math.inf
            else (kind, self._ordinary_bits(token) - cost)
        )

    def spans(self, text: str, with_names: bool = False) -> list[Span]:
        """Return rule matches, plus candidates between them that score at least ``min_bits``.

        ``with_names`` starts an assignment's span at its name. Only the value is ever scored.
        """
        spans = []
        cursor = 0
        group = 0 if with_names else 1
        for kind, match in sorted(
            _iter_rule_matches(text), key=lambda item: item[1].start(group)
        ):
            start, end = match.span(group)
            spans += self._learned(text[cursor:start], cursor)
            spans.append(Span(kind, start, end, *self.score(match[1])))
            cursor = max(cursor, end)
        return spans + self._learned(text[cursor:], cursor)

    @functools.cached_property
    def _runs(self) -> re.Pattern:
        """Regex for runs of the formats' characters that are long enough to reach ``min_bits``."""
        automata = self.automata.values()
        alphabet = _ALPHANUMERIC.union(
            *(state for automaton in automata for state in automaton.moves)
        )
        max_cost = max(_UNSEEN_BITS, *self.ordinary.values())

        def get_min_length(bits: float, char_bits: Mapping[str, float]) -> int:
            return min(
                automaton.shortest_worth(bits, char_bits) for automaton in automata
            )

        min_run_len = get_min_length(
            self.min_bits - max_cost, dict.fromkeys(alphabet, max_cost)
        )
        min_word_len = get_min_length(
            self.min_bits, dict.fromkeys(string.ascii_letters, _LETTER_BITS)
        )
        char_class = f"[{re.escape(''.join(sorted(alphabet)))}]"
        short_word = f"[A-Za-z][a-z]{{0,{max(min_word_len - 2, 0)}}}+(?!{char_class})"
        return re.compile(
            f"(?<!{char_class})(?!{short_word}){char_class}{{{min_run_len},}}"
        )

    def _learned(self, text: str, offset: int) -> list[Span]:
        """Return learned-format matches in a text segment, resolving overlaps by highest score."""
        selected: list[Span] = []
        for run in self._runs.finditer(text) if self.automata else ():
            candidates = (
                self._candidates(kind, run[0], offset + run.start())
                for kind in self.automata
            )
            for span in sorted(
                itertools.chain(*candidates), key=lambda span: -span.bits
            ):
                index = bisect.bisect(selected, span.start, key=lambda other: other.end)
                if index == len(selected) or span.end <= selected[index].start:
                    selected.insert(index, span)
        return selected

    def _candidates(self, kind: str, run: str, offset: int) -> Iterator[Span]:
        """Yield the delimiter-bounded spans of a run that reach ``min_bits`` under one format.

        A new path through the automaton starts after every delimiter. Only the best path into each
        state is kept, so the work stays linear in the length of the run.
        """
        automaton, best_paths, number_start, word_start = self.automata[kind], {}, 0, 0
        for pos, (prev_char, char, next_char) in enumerate(
            zip(END_MARKER + run, run, run[1:] + END_MARKER)
        ):
            paths = [(state, *path, prev_char) for state, path in best_paths.items()]
            paths += (
                [] if prev_char in _ALPHANUMERIC else [(0, 0.0, 0.0, pos, END_MARKER)]
            )
            best_paths = {}
            for state, gain, cost, start, context in paths:
                if transition := automaton.moves[state].get(char):
                    target, bits = transition
                    gain += self._pair_bits(context + char) - bits
                    best_paths[target] = max(
                        (gain, cost + bits, start), best_paths.get(target, ())
                    )
            number_start = number_start if char.isdigit() else pos + 1
            word_start = word_start if char in _WORD_CHARACTERS else pos
            for state, (gain, cost, start) in (
                () if next_char in _ALPHANUMERIC else best_paths.items()
            ):
                plain_bits = _max_plain_char_bits(
                    start >= number_start, start >= word_start
                ) * (pos + 1 - start)
                gain = min(gain + self._pair_bits(char + END_MARKER), plain_bits - cost)
                if gain >= self.min_bits:
                    gain -= automaton.end_bits(state, pos + 1 - start)
                if gain >= self.min_bits:
                    yield Span(LEARNED, offset + start, offset + pos + 1, kind, gain)

    def _ordinary_bits(self, token: str) -> float:
        bigrams = map("".join, itertools.pairwise(END_MARKER + token + END_MARKER))
        plain_bits = _max_plain_char_bits(
            token.isdigit(), _WORD_CHARACTERS.issuperset(token[1:])
        ) * len(token)
        return min(sum(map(self._pair_bits, bigrams)), plain_bits)

    def _pair_bits(self, bigram: str) -> float:
        return self.ordinary.get(bigram, _UNSEEN_BITS)


def extract_labelled_tokens(docs: DataFrame) -> DataFrame:
    """Return ``(kind, value)`` for every rule match, plus other long tokens with a null kind."""

    def label_tokens(text: str) -> list[tuple[str | None, str]]:
        return [(kind, text[start:end]) for kind, start, end in _iter_tokens(text)]

    tokens_udf = text_udf(
        lambda: lambda texts: map(label_tokens, texts.to_pylist()),
        "array<struct<kind: string, value: string>>",
    )
    tokens = docs.select(F.inline_outer(tokens_udf(corpus.text_or_empty())))
    return tokens.filter(F.col("value").isNotNull())


def learn_formats(
    labelled: DataFrame,
    min_bits: float = 12.0,
    examples_per_kind: int = 500,
    max_kinds: int = 64,
    max_example_chars: int = 256,
) -> SecretFormats:
    """Learn an automaton for each ``kind`` of ``value``; rows with a null kind are ordinary tokens.

    Each automaton is fitted to a bounded sample: the ``examples_per_kind`` distinct values with the
    smallest hashes, truncated to ``max_example_chars`` with their original lengths recorded. Neither
    bound limits detection. More than ``max_kinds`` kinds raises ``ValueError``. Character bigrams
    are counted over all distinct ordinary tokens. Null and empty values are ignored. If the input
    has no credentials, no formats are learned and only the rules apply.
    """
    tokens = labelled.select("kind", "value").filter(F.col("value") != "")
    tokens = materialize(tokens.distinct(), "tokens")
    kind_counts_df = tokens.dropna().groupBy("kind").count().limit(max_kinds + 1)
    alphabet = _TOKEN_CHARACTERS + END_MARKER
    padded = F.concat(F.lit(END_MARKER), "value", F.lit(END_MARKER))
    bigrams = F.regexp_extract_all(padded, F.lit(f"(?=([{re.escape(alphabet)}]{{2}}))"))
    bigrams_df = tokens.filter(F.col("kind").isNull()).select(
        F.explode_outer(bigrams).alias("pair")
    )
    bigram_counts_df = bigrams_df.groupBy("pair").count()
    kind_counts, bigram_counts = map(
        dict,
        run_concurrently(
            labelled.sparkSession, kind_counts_df.collect, bigram_counts_df.collect
        ),
    )
    if len(kind_counts) > max_kinds:
        raise ValueError(f"there are more than {max_kinds} kinds of credentials")
    automata = {
        kind: Automaton.learn(
            [row.start for row in rows], lengths=[row.length for row in rows]
        )
        for kind, rows in _sample_examples(
            tokens, kind_counts, examples_per_kind, max_example_chars
        )
    }
    return SecretFormats(
        automata, _compute_bigram_costs(Counter(bigram_counts), alphabet), min_bits
    )


def find_secrets(
    docs: DataFrame, formats: SecretFormats, with_names: bool = False
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row, with spans sorted by start, then ``RULES`` order.

    Spans from different rules may overlap, but learned spans never do. A null text has no spans.
    An assignment's span covers its value, or the whole rule match if ``with_names`` is set.
    """
    scan = functools.partial(formats.spans, with_names=with_names)
    spans_udf = text_udf(
        lambda: lambda texts: map(scan, texts.to_pylist()), _SPANS_SCHEMA
    )
    return docs.select(
        corpus.doc_id(), spans_udf(corpus.text_or_empty()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, formats: SecretFormats, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret or overlapping group with ``placeholder``. A null text stays null."""

    def redact(text: str) -> str:
        parts, cursor = [], 0
        for span in formats.spans(text):
            if span.start >= cursor:
                parts += text[cursor : span.start], placeholder
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    redact_udf = text_udf(
        lambda: lambda texts: map(redact, texts.to_pylist()), "string"
    )
    return corpus.with_text(docs, redact_udf(corpus.text_or_empty()))


def _max_plain_char_bits(is_number: bool, is_word: bool) -> float:
    """Return the per-character cost cap for numbers and words, however rare in the corpus."""
    return _DIGIT_BITS if is_number else _LETTER_BITS if is_word else math.inf


def _iter_rule_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, pattern in RULES.items():
        matches = re.finditer(pattern, text)
        yield from (
            (kind, match) for match in matches if len(match[1]) >= MIN_SECRET_CHARS
        )


def _iter_tokens(text: str) -> Iterator[tuple[str | None, int, int]]:
    """Yield ``(kind, start, end)`` for each rule match, then for long tokens outside them."""
    covered = bytearray(len(text))
    for kind, match in _iter_rule_matches(text):
        start, end = match.span(1)
        covered[start:end] = b"\1" * (end - start)
        yield kind, start, end
    for match in re.finditer(_ORDINARY_TOKEN_PATTERN, text):
        if covered.find(1, *match.span()) < 0:
            yield None, *match.span()


def _sample_examples(
    tokens: DataFrame, kind_counts: Mapping[str, int], sample_size: int, max_chars: int
) -> Iterator[tuple[str, list[Row]]]:
    """Yield each kind with the prefix (``start``) and ``length`` of its lowest-hash values.

    A hash threshold keeps about twice ``sample_size`` rows, so no task collects all of a kind.
    """
    fractions = (
        (F.lit(kind), F.lit((2 * sample_size + 20) / count))
        for kind, count in kind_counts.items()
    )
    threshold = F.create_map(*itertools.chain(*fractions)).cast("map<string, double>")[
        F.col("kind")
    ]
    hashed = tokens.withColumn("draw", F.xxhash64("value") / 2.0**64 + 0.5)
    sampled = hashed.filter(F.col("draw") < threshold).select(
        "kind", "draw", F.left("value", F.lit(max_chars)), F.length("value")
    )
    rows = sorted(sampled.toDF("kind", "draw", "start", "length").collect())
    for kind, kind_rows in itertools.groupby(rows, lambda row: row.kind):
        yield kind, list(kind_rows)[:sample_size]


def _compute_bigram_costs(counts: Counter, alphabet: str) -> dict[str, float]:
    """Return the cost in bits of each character given the previous one.

    Counts are discounted by one so a candidate cannot bias its own score, then smoothed by +0.5.
    """
    costs = {}
    for first in alphabet:
        smoothed = {
            first + second: max(counts[first + second], 1) - 0.5 for second in alphabet
        }
        total = sum(smoothed.values())
        costs.update(
            {bigram: math.log2(total / count) for bigram, count in smoothed.items()}
        )
    return costs
