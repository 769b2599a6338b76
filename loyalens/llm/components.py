"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalens.llm.shuffles import materialise, with_group_aggregates


def connected_components(pairs_df: DataFrame, checkpoint_folder: str) -> DataFrame:
    """Map each linked ``doc_id`` to ``component_id``, its component's minimum ID. Those root IDs get no row.

    ``pairs_df`` has two ID columns. The number of iterations is logarithmic in the longest path length, and
    each iteration is materialised under ``checkpoint_folder``. No task holds all edges of a single node.
    """
    edges_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("node"),
        F.least(*pairs_df.columns).alias("other"),
    )
    for iteration in count():
        edges_df = materialise(
            edges_df.filter("node > other").distinct(),
            f"{checkpoint_folder}/{iteration}",
        )
        if _is_star_forest(edges_df):
            return edges_df.toDF("doc_id", "component_id")
        edges_df = _small_star(_large_star(edges_df))


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrise_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes_df.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_df = with_group_aggregates(
        _symmetrise_edges(edges_df), "node", "other", least=F.min("other")
    )
    return with_min_df.filter("other > node").select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min_df = with_group_aggregates(edges_df, "node", "other", least=F.min("other"))
    return with_min_df.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    )
