"""Connected components using alternating large-star and small-star operations.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", 2014. The number of iterations is logarithmic in the component size, and the edge count
never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from fundtally.operators.skew import join_lookup
from fundtally.workspace import LoopTable, checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each node in the (``node``, ``other``) pairs with its ``component``'s smallest node."""
    ordered_pairs = pairs.select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    ordered_pairs = checkpoint(ordered_pairs.distinct())
    edges = ordered_pairs.filter(col("high") != col("low"))
    edge_checkpoint = LoopTable()
    while not _is_star_forest(edges):
        edges = edge_checkpoint.save(_small_star(_large_star(edges)))
    nodes = ordered_pairs.select(explode(array("high", "low")).alias("node")).distinct()
    return nodes.join(edges, col("node") == col("high"), "left").select(
        "node", coalesce("low", "node").alias("component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = join_lookup(edges, _smallest_neighbours(edges), ["high"])
    return joined.select(node.alias("high"), col("smallest").alias("low")).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return nodes.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
