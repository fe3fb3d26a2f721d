"""Connected components of an edge list, as DataFrame joins.

In each round every vertex takes the least of its neighbours and itself as its
parent, and parents are followed up to their roots. The vertices below a root
become one: edges take on the roots at their ends, and those inside a root or
repeated are dropped. So a group of many near copies is one vertex after a
round, and what is left shrinks by half at least. The rounds end when no edge
is left, and the result is complete for any graph. Each step is checkpointed
to keep the lineage short, and the driver reads one count of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import shared_dir


def connected_components(spark: SparkSession, edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(id, component) for every vertex that appears in `edges`; the component
    is the least id of its connected set. Edges with a null end are ignored."""
    shared_dir(spark)  # sets the checkpoint folder
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).dropna()
    edges = e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint()
    labels = None
    while True:
        ends = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        parents = ends.groupBy(F.col("u").alias("id")).agg(F.least("id", F.min("v")).alias("component")).checkpoint()
        while True:  # a chain of n parents takes about log n steps
            upper = parents.select(F.col("id").alias("component"), F.col("component").alias("upper"))
            jumped = parents.join(upper, "component").select("id", F.col("upper").alias("component"), (F.col("upper") < F.col("component")).alias("moved")).checkpoint()
            parents = jumped.select("id", "component")
            if not jumped.filter("moved").limit(1).count():
                break
        if labels is None:
            labels = parents
        else:
            labels = labels.join(parents.select(F.col("id").alias("component"), F.col("component").alias("root")), "component", "left").select(
                "id", F.coalesce("root", "component").alias("component")).checkpoint()
        root = lambda end: parents.select(F.col("id").alias(end), F.col("component").alias(f"root_{end}"))
        edges = edges.join(root("u"), "u").join(root("v"), "v").filter("root_u != root_v").select(
            F.least("root_u", "root_v").alias("u"), F.greatest("root_u", "root_v").alias("v")).distinct().checkpoint()
        if not edges.limit(1).count():
            return labels
