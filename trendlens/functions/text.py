"""Text cleaning and tokenizing as JVM-side column expressions.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the cleaner: ASCII letters, digits, space and newline.
# Everything else is deleted (not replaced), so "well-known" becomes
# "wellknown" and accented letters vanish.
CLEAN_PATTERN = "[^a-zA-Z0-9 \n]"

# Longest body kept after cleaning; longer bodies are cut, even mid-word.
MAX_BODY_CHARS = 32766

# Token separators: space, tab, newline, carriage return, form feed and
# vertical tab.
TOKEN_SEPARATOR = "[ \\t\\n\\r\\f\\x0B]"

# Characters stripped from both ends of a cleaned body.
BODY_TRIM_CHARS = " \n"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_title(c: str | Column, pattern: str = CLEAN_PATTERN) -> Column:
    """Delete unwanted characters from a headline; null becomes ``'N/A'``.

    The result is not trimmed and an empty result stays empty.
    """
    return F.coalesce(F.regexp_replace(_col(c), pattern, ""), F.lit("N/A"))


def trimmed_clean_body(c: str | Column, pattern: str = CLEAN_PATTERN) -> Column:
    """Cleaned body with spaces and newlines stripped at both ends, uncut."""
    return F.btrim(F.regexp_replace(_col(c), pattern, ""), F.lit(BODY_TRIM_CHARS))


def clean_body(
    c: str | Column,
    pattern: str = CLEAN_PATTERN,
    max_chars: int = MAX_BODY_CHARS,
) -> Column:
    """Cleaned, trimmed body cut to ``max_chars`` characters (null stays null)."""
    return F.substring(trimmed_clean_body(c, pattern), 1, max_chars)


def parse_publication_date(c: str | Column) -> Column:
    """Calendar date from the first ten characters, read as ``yyyy-MM-dd``.

    ISO timestamps with or without fractions or offsets give their date part;
    anything else (``dd/MM/yyyy``, words, impossible dates, blanks) is null.
    """
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def tokenize(c: str | Column, keep_empty: bool = False) -> Column:
    """Lower-case and split at whitespace characters, keeping order.

    Empty pieces (from doubled separators) are dropped unless ``keep_empty``;
    a null text gives a null list.
    """
    words = F.split(F.lower(_col(c)), TOKEN_SEPARATOR)
    return words if keep_empty else F.array_remove(words, "")


def remove_stop_words(words: str | Column, stop_words: Iterable[str]) -> Column:
    """Drop every token equal to a stop word, keeping order and repeats.

    A null list stays null. The stop list is a small fixed dictionary and is
    inlined as a set literal, as MLlib's ``StopWordsRemover`` does.
    """
    stops = sorted(set(stop_words))
    if not stops:
        return _col(words)
    return F.filter(_col(words), lambda w: ~w.isin(stops))


def format_weight(c: str | Column, decimals: int = 4) -> Column:
    """A weight as text with exactly ``decimals`` decimals.

    Rounding is half up from the shortest decimal form of the double, so
    0.00015 gives ``0.0002``.
    """
    return F.format_string(f"%.{int(decimals)}f", _col(c))
