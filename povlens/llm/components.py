"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from povlens.llm.rows import stored


def connected_components(links: DataFrame) -> DataFrame:
    """id, label for every id in `links` (a, b): the smallest id that links lead to.

    In each round an id takes the smallest label among its own and its neighbours',
    and then that label's own label, so long chains shrink by half. Each round is
    written to the checkpoint folder. It ends when no label changes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges = stored(both)
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("label")))
    while True:
        heard = edges.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("label").alias("heard"))
        nearer = labels.join(heard, F.col("id") == F.col("a")).select("id", F.col("label").alias("old"), F.least("label", "heard").alias("near"))
        own = labels.select(F.col("id").alias("near"), F.col("label").alias("far"))
        new = stored(nearer.join(own, "near").select("id", "old", F.least("near", "far").alias("label")))
        labels = new.select("id", "label")
        if new.where("old <> label").isEmpty():
            return labels
