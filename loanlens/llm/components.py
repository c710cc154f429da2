"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode

from loanlens.llm.corpus import salted_join_groups
from loanlens.session import checkpoint_to_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``left``-``right`` edges with ``root``, its component's minimum.

    Each iteration rewires edges towards smaller nodes while preserving connectivity, until every
    component is a star. Even long chains converge in few iterations. Neighbours are aggregated to
    their minimum, never collected, and the edges of high-degree nodes are salted across tasks.
    Each iteration is checkpointed to shared storage. Self-loops and edges with a null endpoint are
    ignored.
    """
    edges = input_edges.selectExpr(
        "greatest(left, right) AS high", "least(left, right) AS low"
    )
    while True:
        edges = checkpoint_to_parquet(edges.where("high != low").distinct(), "edges")
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("root"), count("*").alias("degree")
        )
        nodes = checkpoint_to_parquet(nodes, "nodes")
        if nodes.where("root < node AND degree > 1").isEmpty():
            return nodes.drop("degree")
        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        low_roots = nodes.selectExpr("node AS low", "root", "degree AS group_size")
        large_star_edges = checkpoint_to_parquet(
            salted_join_groups(edges, low_roots, "low").select("high", "root"), "lifted"
        )
        # Small star: connect each node and its smaller neighbours to their minimum.
        min_neighbours = large_star_edges.groupBy("high").agg(
            F.min("root").alias("low"), count("*").alias("group_size")
        )
        endpoints = explode(array("high", "root")).alias("high")
        edges = salted_join_groups(
            large_star_edges, checkpoint_to_parquet(min_neighbours, "lowest"), "high"
        ).select(endpoints, "low")
