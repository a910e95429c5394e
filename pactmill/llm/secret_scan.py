"""Detect credentials in text using known formats and Shannon entropy.

A candidate is a long run of characters from one class. Its entropy is computed incrementally over
a sliding window, by updating the counts of the characters that enter and leave. A candidate is
flagged as a secret if any window reaches the threshold for its class, so a long low-entropy prefix
cannot mask a key. Candidates on the allow-list are skipped.

The scan uses only built-in row-level expressions, so it needs no shuffle or Python UDF.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.llm.expressions import let, prefix_scan


class Format(NamedTuple):
    """A known secret format.

    The secret is capture ``group``, which must end the match and be at least ``min_length`` long.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """A key alphabet with its sliding window size and entropy threshold."""

    name: str
    alphabet: str
    window: int
    min_bits: float


FORMATS = (
    Format(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Format("access", r"AKIA[A-Z0-9]{16,}"),
    Format("hex", r"[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "base32", string.ascii_uppercase + string.digits, window=20, min_bits=3.5
    ),
    CharacterClass(
        "base64", string.ascii_letters + string.digits + "+/_-", 20, min_bits=3.8
    ),
)

# Common high-entropy false positives. Each pattern must match a whole candidate.
ALLOW_LIST = (
    r"[0-9+/_-]+",  # numbers and dates
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[0-9]{1,8}+(?![A-Za-z0-9])|[+/_-])++",  # words
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"(?i).*(?:example|placeholder|abcdefgh|0123456789).*",  # placeholders and alphabets
)

ENTROPY_KIND = "entropy"

# Long strings are split into blocks because seeking to a character offset in UTF-8 is O(n).
_BLOCK_CHARS = 1_024

_SPANS_TYPE = (
    "array<struct<start: int, order: int, end: int, kind: string,"
    " character_class: string, bits: double>>"
)


def secret_spans(
    text: Column | str,
    formats: Sequence[Format] = FORMATS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return all secrets in a text as an array of ``(kind, start, end, character_class, bits)``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by the
    order of ``formats`` and ``classes``; spans from different detectors may overlap. The last two
    fields and the allow-list apply only to ``entropy`` spans. Null or empty text has no spans. A
    known-format span covers only the secret, unless ``whole_matches`` extends it to the full
    regex match, such as the ``password=`` before a value.
    """

    def find_all_spans(full_text: Column) -> Column:
        span_arrays = [
            _find_format_spans(full_text, fmt, order, whole_matches)
            for order, fmt in enumerate(formats)
        ]
        for order, char_class in enumerate(classes, len(formats)):
            span_arrays.append(
                _find_entropy_spans(full_text, char_class, allow_list, order)
            )
        return F.sort_array(F.concat(F.array().cast(_SPANS_TYPE), *span_arrays))

    fields = ("kind", "start", "end", "character_class", "bits")
    return F.transform(
        let(F.coalesce(text, F.lit("")), find_all_spans),
        lambda span: F.struct(*(span[field].alias(field) for field in fields)),
    )


def scan_documents(
    documents: DataFrame, whole_matches: bool = False, **detectors: Sequence
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicate rows and null ids."""
    spans = secret_spans("text", whole_matches=whole_matches, **detectors)
    return documents.select("doc_id", spans.alias("spans"))


def redacted(
    text: Column | str, placeholder: str = "[REDACTED]", **detectors: Sequence
) -> Column:
    """Replace secrets with ``placeholder``, merging overlapping spans. Nulls are preserved."""
    text = F.col(text) if isinstance(text, str) else text

    def extract_gaps(spans: Column, blocks: Column) -> Column:
        def slice_gap(start: Column, stop: Column) -> Column:
            return F.when(
                start <= stop, _substring_from_blocks(blocks, start, stop - start)
            )

        gap_starts = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
        return F.zip_with(
            gap_starts, F.array_append(spans["start"], F.length(text)), slice_gap
        )

    def redact_spans(spans: Column) -> Column:
        gaps = let(_blocks(text), lambda blocks: extract_gaps(spans, blocks))
        return F.when(F.size(spans) > 0, F.array_join(gaps, placeholder)).otherwise(
            text
        )

    return let(secret_spans(text, **detectors), redact_spans)


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy, in bits per character, of a string in ``char_class``."""

    def compute_block_entropies(blocks: Column) -> Column:
        chunk_length = F.lit(_BLOCK_CHARS + char_class.window - 1)
        overlapping = F.transform(
            blocks,
            lambda _, i: _substring_from_blocks(blocks, i * _BLOCK_CHARS, chunk_length),
        )
        return F.transform(
            overlapping, lambda chunk: _max_window_entropy(chunk, char_class)
        )

    return F.array_max(let(_blocks(candidate), compute_block_entropies))


def _blocks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)


def _substring_from_blocks(blocks: Column, start: Column, length: Column) -> Column:
    """Return up to ``length`` characters from offset ``start`` of a text split into blocks."""
    first, count = (
        F.floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, length)
    )
    joined_blocks = F.array_join(F.slice(blocks, first + 1, count + 2), "")
    return joined_blocks.substr(start % _BLOCK_CHARS + 1, length)


def _max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy, or null if the string is shorter than the window.

    A window of w characters with counts c has entropy log2(w) - sum(c * log2(c)) / w. Each step
    changes two counts, so only two terms of that sum are updated.
    """
    window = char_class.window
    alphabet = F.lit(char_class.alphabet)
    terms = F.lit([count * math.log2(count or 1) for count in range(window + 1)])

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        counts = state["counts"]
        old_count = state["counts"][symbol]
        head = F.slice(counts, 1, symbol)
        tail = F.slice(counts, symbol + 2, F.size(counts))
        counts = F.concat(head, F.array(old_count + delta), tail)
        total = state["sum"] - terms[old_count] + terms[old_count + delta]
        return _window_state(counts, total, state["lowest_sum"])

    def slide_window(symbols: Column, state: Column, i: Column) -> Column:
        trimmed = F.when(
            i >= window, update_count(state, symbols[i - window], -1)
        ).otherwise(state)
        return let(
            let(
                trimmed,
                lambda trimmed_state: update_count(trimmed_state, symbols[i], +1),
            ),
            lambda updated: _window_state(
                updated["counts"],
                updated["sum"],
                F.least(updated["lowest_sum"], F.when(i >= window - 1, updated["sum"])),
            ),
        )

    zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
    return let(
        F.transform(F.split(candidate, ""), lambda char: F.instr(alphabet, char) - 1),
        lambda symbols: F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1),
            _window_state(zero_counts, F.lit(0.0), F.lit(None).cast("double")),
            lambda state, i: slide_window(symbols, state, i),
            lambda state: math.log2(window) - state["lowest_sum"] / window,
        ),
    )


def _window_state(counts: Column, total: Column, lowest_sum: Column) -> Column:
    return F.struct(
        counts.alias("counts"), total.alias("sum"), lowest_sum.alias("lowest_sum")
    )


def _find_format_spans(
    text: Column, fmt: Format, order: int, whole_matches: bool
) -> Column:
    def to_span(match: Column, end: Column) -> Column:
        secret = F.regexp_extract(match, fmt.pattern, fmt.group) if fmt.group else match
        span_text = match if whole_matches else secret
        return F.when(
            F.length(secret) >= fmt.min_length,
            _build_span(span_text, end, order, fmt.kind),
        )

    return _matches_to_spans(text, fmt.pattern, to_span)


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], order: int
) -> Column:
    allow_pattern = rf"\A(?:{'|'.join(f'(?:{pattern})' for pattern in allow_list)})\z"

    def to_span(candidate: Column, end: Column) -> Column:
        entropy = F.when(
            ~candidate.rlike(allow_pattern),
            F.round(peak_entropy(candidate, char_class), 9),
        )
        return let(
            entropy,
            lambda bits: F.when(
                bits >= char_class.min_bits,
                _build_span(candidate, end, order, ENTROPY_KIND, char_class.name, bits),
            ),
        )

    candidate_pattern = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    return _matches_to_spans(text, candidate_pattern, to_span)


def _matches_to_spans(
    text: Column, pattern: str, to_span: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``to_span`` to each regex match and its end offset, and drop null results.

    Spark does not return match offsets, so they are computed as a running sum of the lengths of
    matches and gaps.
    """

    def locate_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(
            F.zip_with(matches, prefix_scan(lengths, operator.add), to_span)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_spans)


def _build_span(
    match: Column,
    end: Column,
    order: int,
    kind: str,
    character_class: str | None = None,
    bits: Column | None = None,
) -> Column:
    return F.struct(
        (end - F.length(match)).alias("start"),
        F.lit(order).alias("order"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
        F.lit(character_class).cast("string").alias("character_class"),
        F.lit(bits).cast("double").alias("bits"),
    )
