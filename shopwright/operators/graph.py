"""Connected components of a bipartite graph by iterative minimum-label propagation.

Each left node starts with its own id as label. Every round, a right node takes the
smallest label of its left neighbours and a left node the smallest label of its
right neighbours; then every left node jumps to its label's label (pointer
jumping), which halves long label chains, so the number of rounds grows with the
logarithm of the component diameter rather than the diameter. Rounds repeat until
no label changes, and every node ends with the smallest left id of its component. Labels are checkpointed to the shared
checkpoint folder each round, which bounds the lineage and lets a lost executor
be recovered from the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.config import checkpoint_root


def bipartite_components(
    edges: DataFrame, left: str, right: str, max_rounds: int = 100
) -> DataFrame:
    """Label each left node with the smallest left id of its connected component.

    ``edges`` holds (left, right) pairs with no NULLs. Returns (left, component_id)
    and keeps every left node that has an edge.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(left, right).distinct().checkpoint(eager=True)
    labels = e.select(left).distinct().withColumn("label", F.col(left))
    converged = False
    for _ in range(max_rounds):
        right_labels = (
            e.join(labels, left).groupBy(right).agg(F.min("label").alias("label"))
        )
        proposed = (
            e.join(right_labels, right).groupBy(left).agg(F.min("label").alias("__new"))
        )
        stepped = labels.join(proposed, left, "left").select(
            left,
            F.least(F.col("label"), F.coalesce("__new", "label")).alias("label"),
            F.col("label").alias("__old"),
        )
        # A label is itself a left node; take that node's label too.
        hops = stepped.select(F.col(left).alias("label"), F.col("label").alias("__hop"))
        updated = (
            stepped.join(hops, "label", "left")
            .select(
                left,
                F.least(F.col("label"), F.coalesce("__hop", "label")).alias("label"),
                "__old",
            )
            .withColumn("__changed", F.col("label") < F.col("__old"))
            .checkpoint(eager=True)
        )
        changed = updated.filter(F.col("__changed")).limit(1).count()
        labels = updated.select(left, "label")
        if changed == 0:
            converged = True
            break
    if not converged:
        raise RuntimeError(f"labels still changing after {max_rounds} rounds")
    return labels.withColumnRenamed("label", "component_id")
