"""Groups of linked records, found by passing the smallest id along the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.sources.intermediate import stored


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links (a, b)``: one row ``(node, component)`` per linked node.

    ``component`` is the smallest node reachable. Every round, each node takes the smallest
    label among its neighbours and then that label's own label, so labels travel in jumps.
    Rounds are written to the shared folder; nothing but a yes or no reaches the driver.
    Links with a null end are ignored, repeated ones do no harm.
    """
    ends = links.select("a", "b").where("a is not null and b is not null and a <> b")
    both = stored(ends.union(ends.select("b", "a")).distinct(), "links")
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels"
    )
    kind = both.schema["a"].dataType
    settled = False
    while not settled:
        near = both.join(labels, both.a == labels.node).select(
            F.col("b").alias("node"), "component", F.lit(None).cast(kind).alias("own")
        )
        near = near.union(labels.select("node", "component", F.col("component").alias("own")))
        near = near.groupBy("node").agg(F.min("component").alias("near"), F.min("own").alias("own"))
        jump = labels.select(F.col("node").alias("near"), "component")
        moved = (F.col("component") != F.col("own")).alias("moved")
        labels = stored(near.join(jump, "near").select("node", "component", moved), "labels")
        # Labels only fall, so once none moves no neighbour has a smaller one.
        settled = labels.where("moved").isEmpty()
    return labels.select("node", "component")
