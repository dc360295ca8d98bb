"""Connected components of a bipartite graph by min-label propagation.

Items (say hosts) are linked through shared groups (say seconds).  Each
round gives every group the least label of its items and every item the
least label of its groups, then lets every item also take the label of the
item its label names (pointer jumping), which halves long chains each round
instead of walking them one hop at a time.  Labels are item names of the
same component and only fall, so the rounds stop when no label changes.  The state is one row per item and per group, never one per
pair, and each round's labels are checkpointed to the shared folder so the
plan stays short and a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwatch.config import work_root


def connected_components(edges: DataFrame, item: str, group: str) -> DataFrame:
    """`item, component` for every item in `edges`; component = least item of its set."""
    spark = edges.sparkSession
    work_root(spark)
    edges = edges.select(F.col(item).alias("item"), F.col(group).alias("grp")).distinct()
    edges = edges.checkpoint()
    labels = edges.select("item", F.col("item").alias("label")).distinct().checkpoint()
    while True:
        grp_label = (edges.join(labels, "item").groupBy("grp")
                     .agg(F.min("label").alias("glabel")))
        hop = (edges.join(grp_label, "grp").groupBy("item")
               .agg(F.min("glabel").alias("label")))
        jumped = (hop.alias("a").join(hop.alias("b"), F.col("a.label") == F.col("b.item"), "left")
                  .select(F.col("a.item").alias("item"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                          .alias("label"))).checkpoint()
        settled = (jumped.alias("n").join(labels.alias("o"), "item")
                   .where(F.col("n.label") < F.col("o.label")).isEmpty())
        labels = jumped
        if settled:
            break
    return labels.select(F.col("item").alias(item), F.col("label").alias("component"))
