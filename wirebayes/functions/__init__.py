"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from wirebayes.functions.labels import label_items, select_label_set
from wirebayes.functions.text import (
    ascii_lower,
    clean_text,
    drop_short,
    normalized_text,
    raw_tokens,
    remove_terms,
    tokens,
)
from wirebayes.functions.time import utc_day, utc_hour, utc_month

__all__ = [
    "ascii_lower",
    "clean_text",
    "normalized_text",
    "tokens",
    "raw_tokens",
    "remove_terms",
    "drop_short",
    "label_items",
    "select_label_set",
    "utc_day",
    "utc_hour",
    "utc_month",
]
