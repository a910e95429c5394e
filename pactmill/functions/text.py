"""Text expressions. Whitespace and case handling are ASCII-only."""

import string
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from pactmill.functions.columns import holds, is_finite

# Java matches listed characters with a lookup table, twice as fast as a Unicode category check.
_READABLE_PATTERN = rf"[{string.ascii_letters}{string.digits} ]+|[\p{{L}}\p{{Nd}}]+"


def base_name(path: Column | str) -> Column:
    """Return the last path segment: the whole path if it has no slash, empty if it ends in one."""
    return F.substring_index(path, "/", -1)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # For pure ASCII, lower is equivalent and several times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    # Most texts contain only single spaces, and a few substring checks are cheaper than the regex.
    needs_collapse = reduce(
        or_, (text.contains(space) for space in ("  ", *string.whitespace[1:]))
    )
    return F.when(needs_collapse, F.regexp_replace(text, r"\s+", " ")).otherwise(text)


def is_non_empty(text: Column | str) -> Column:
    """Return whether the text is neither null nor empty. Whitespace-only text is non-empty."""
    return holds(F.octet_length(text) > 0)


def has_content(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return is_non_empty(F.ltrim(text, F.lit(string.whitespace)))


def readable_char_ratio(text: Column | str) -> Column:
    """Return the fraction of characters that are letters, digits or spaces; null for empty text.

    Garbled extractions are full of symbols, so this is a proxy for extraction confidence.
    """
    num_unreadable = F.length(F.regexp_replace(text, _READABLE_PATTERN, ""))
    return F.try_divide(F.length(text) - num_unreadable, F.length(text))


def format_percent(fraction: Column, decimals: int) -> Column:
    """Format a fraction like ``62.5%``, rounding half to even. Non-finite values return null."""
    percent = fraction * 100
    formatted = F.replace(F.format_number(percent, decimals), F.lit(","))
    return F.when(is_finite(percent), F.concat(formatted, F.lit("%")))
