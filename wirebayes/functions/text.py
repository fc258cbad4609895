"""Text cleaning and tokenising as Spark column expressions.

Cleaning rule, in this order:
  (a) map ASCII A-Z to a-z; nothing else changes case (so 'É' or the Kelvin
      sign stay as they are; Spark's ``lower`` would fold the Kelvin sign);
  (b) delete apostrophes, full stops, semicolons, colons, question and
      exclamation marks (optionally hyphens too), so 'U.S.' becomes 'us';
  (c) blank '&quot', '&amp' and then every remaining character outside a-z.
Tokens are the maximal runs of a-z that remain, in order with repeats.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Characters deleted (not blanked) in step (b): apostrophe . ; : ? !
DELETED_PUNCTUATION = "'.;:?!"
# Step (c): the two entities that are blanked, then anything outside a-z.
BLANKED = "&quot|&amp|[^a-z]"
# ASCII white space for raw tokens: space, tab, LF, CR, FF, VT.
RAW_TOKEN = "[^ \\t\\n\\r\\f\\x0B]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(_col(c), ASCII_UPPER, ASCII_LOWER)


def lowered_and_deleted(c: str | Column, join_hyphens: bool = False) -> Column:
    """Steps (a) and (b) in one pass over the text; a character without a counterpart is deleted."""
    deleted = DELETED_PUNCTUATION + ("-" if join_hyphens else "")
    return F.translate(F.coalesce(_col(c), F.lit("")), ASCII_UPPER + deleted, ASCII_LOWER)


def clean_text(c: str | Column, join_hyphens: bool = False) -> Column:
    """Steps (a) to (c): a string of a-z and spaces (NULL is treated as empty)."""
    s = lowered_and_deleted(c, join_hyphens)
    return F.regexp_replace(s, BLANKED, " ")


def normalized_text(c: str | Column, join_hyphens: bool = False) -> Column:
    """Cleaned text with every run of spaces collapsed to one space (no trimming)."""
    return F.regexp_replace(clean_text(c, join_hyphens), "  +", " ")


def tokens(c: str | Column, join_hyphens: bool = False) -> Column:
    """Cleaned lower-case word tokens, in order with repeats; [] for NULL or empty text."""
    s = lowered_and_deleted(c, join_hyphens)
    s = F.regexp_replace(s, "&quot|&amp", " ")
    return F.regexp_extract_all(s, F.lit("[a-z]+"), 0)


def raw_tokens(c: str | Column) -> Column:
    """Maximal runs of non-white-space characters, case and punctuation kept."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(RAW_TOKEN), 0)


def remove_terms(token_array: str | Column, terms: Iterable[str]) -> Column:
    """Drop tokens equal to any of ``terms``; order and repeats of the rest are kept.

    The term list becomes an IN-list, which the optimizer turns into a hash set
    lookup (InSet) evaluated inside generated code.
    """
    terms = sorted(set(terms))
    if not terms:
        return _col(token_array)
    return F.filter(_col(token_array), lambda t: ~t.isin(terms))


def drop_short(token_array: str | Column, min_len: int) -> Column:
    """Keep tokens with at least ``min_len`` characters."""
    if min_len <= 1:
        return _col(token_array)
    return F.filter(_col(token_array), lambda t: F.length(t) >= min_len)
