"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirebayes.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (id, component).

    ``links`` has columns a and b; direction, repeats and self-links don't matter. Each
    step gives every id the smallest label among its neighbours, then the label of its
    label, so long chains shorten by half or more. No task needs all links of an id.
    """
    both = materialize(
        links.select("a", "b").union(links.select("b", "a")).where("a is not null and b is not null").distinct()
    )
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (
            both.join(labels, both.b == labels.id)
            .groupBy("a")
            .agg(F.min("component").alias("near"))
            .join(labels, F.col("a") == F.col("id"))
            .select("id", F.col("component").alias("old"), F.least("near", "component").alias("component"))
        )
        next_label = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        step = materialize(
            near.join(next_label, "component").select("id", "old", F.least("component", "next").alias("component"))
        )
        labels = step.select("id", "component")
        if step.where("old <> component").isEmpty():
            return labels
