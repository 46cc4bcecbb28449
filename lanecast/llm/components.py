"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node reachable.  In each round a node takes
    the smallest label among its neighbours and then that label's own label,
    so distances to the smallest node shrink geometrically.  Rounds are
    written tables; only the count of changed labels comes to the driver.
    """
    links = links.where("a <> b")
    # Both directions come from one pass: links found anew for each could differ, as they may depend on row order.
    both = F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(links.select(F.inline(both)).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")), "labels")
    changed = 1
    while changed:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, labels.node == near.a, "left").select("node", F.least("component", "near").alias("next"), F.col("component").alias("was"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("beyond"))
        moved = moved.join(roots, F.col("next") == F.col("root"), "left").select("node", F.least("next", "beyond").alias("component"), "was")
        moved = stored(moved, "labels")
        changed = moved.where("component <> was").count()
        labels = moved.select("node", "component")
    return labels
