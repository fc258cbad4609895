"""Stop-word lists.

A stop list is a small, fixed-size table (one word per row, several named
lists). Operators match tokens against it exactly, so the list is cleaned once:
leading and trailing spaces and tabs removed, blanks dropped, repeats collapsed,
case kept (an entry in capitals can never equal a lower-case token).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_stop_word_list(stop_words: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """Distinct cleaned terms of the chosen lists (all lists when ``lists`` is None)."""
    rows = stop_words if lists is None else stop_words.filter(F.col("list_name").isin(list(lists)))
    term = F.regexp_replace(F.col("term"), "^[ \\t]+|[ \\t]+$", "")
    return rows.select(term.alias("term")).filter(F.col("term") != "").distinct()


def stop_terms(stop_words: DataFrame, lists: Sequence[str] | None = None) -> list[str]:
    """The cleaned stop terms as a sorted list, for use as a hashed set inside generated code."""
    return sorted(r.term for r in read_stop_word_list(stop_words, lists).collect())
