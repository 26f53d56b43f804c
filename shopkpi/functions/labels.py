"""Cleaning of free-text labels and shop names, all as built-in JVM expressions.

Java's ``\\w`` and ``\\s`` classes are ASCII-only, so the patterns spell out the Unicode
classes: letters ``\\p{L}``, digits ``\\p{N}`` and every kind of whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: Java's \s (tab, line ends, space), the space separators \p{Z}
# (no-break, ideographic, en/em spaces, line and paragraph separators), the
# information separators U+001C..U+001F and NEXT LINE U+0085.
WHITESPACE_CLASS = r"\s\p{Z}\x{1c}-\x{1f}\x{85}"
PUNCTUATION_PATTERN = r"[^\p{L}\p{N}" + WHITESPACE_CLASS + r"]"
WHITESPACE_PATTERN = "[" + WHITESPACE_CLASS + "]"

LOCAL_LABEL = "LOCAL"
MISSING_LABEL = "nan"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def country_from_shop_name(name: Column | str) -> Column:
    """Country code: the last two characters of the upper-cased web name, untrimmed.

    ``store.co.uk`` gives ``UK`` and ``store.com`` gives ``OM``; there is no lookup.
    """
    return F.right(F.upper(_col(name)), F.lit(2))


def strip_punctuation(label: Column | str) -> Column:
    """Remove every character that is not a Unicode letter, digit or whitespace."""
    return F.regexp_replace(_col(label), PUNCTUATION_PATTERN, "")


def strip_whitespace(text: Column | str) -> Column:
    """Remove all Unicode whitespace; a missing value becomes the text ``nan``."""
    return F.regexp_replace(
        F.coalesce(_col(text).cast("string"), F.lit(MISSING_LABEL)), WHITESPACE_PATTERN, ""
    )


def normalize_currency_label(label: Column | str) -> Column:
    """Free-text discount currency label to an upper-case code; ``EURO`` becomes ``EUR``.

    ``' Euro.'`` and ``'e u r o'`` give ``EUR``, ``'euros'`` gives ``EURS``, a null gives
    ``NAN`` and a bare symbol such as ``'€'`` gives empty text.
    """
    compact = strip_whitespace(strip_punctuation(label))
    return F.replace(F.upper(compact), F.lit("EURO"), F.lit("EUR"))


def resolve_local_currency(clean_label: Column | str, currency: Column | str) -> Column:
    """The shop's own currency where the cleaned label is exactly ``LOCAL``."""
    clean_label = _col(clean_label)
    return F.when(clean_label == F.lit(LOCAL_LABEL), _col(currency)).otherwise(clean_label)
