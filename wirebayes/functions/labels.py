"""Topic label line parsing.

A label line is a comma-separated list of topic codes. The label set keeps, in
order, the items containing the marker 'CAT' (case-sensitive, anywhere in the
item), ASCII lower-cased, neither trimmed nor deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wirebayes.functions.text import ascii_lower

TOPIC_MARKER = "CAT"


def label_items(line: str | Column, marker: str = TOPIC_MARKER) -> Column:
    """Items of the line containing ``marker``, unchanged; [] for NULL or empty lines."""
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(F.coalesce(c, F.lit("")), ","), lambda x: x.contains(marker))


def select_label_set(line: str | Column, marker: str = TOPIC_MARKER, lowercase: bool = True) -> Column:
    """The label set of a line: ``label_items`` lower-cased (ASCII) when asked."""
    items = label_items(line, marker)
    return F.transform(items, ascii_lower) if lowercase else items
