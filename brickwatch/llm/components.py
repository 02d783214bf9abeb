"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Between iterations, each task also contracts its partition's edges, which avoids most iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from brickwatch.llm import batches
from brickwatch.llm.corpus import materialize
from brickwatch.operators.relational import lookup


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``(node, component)`` for every node except the smallest in each component.

    ``edges_df`` has two node id columns and should be cheap to read twice. Each component is
    labelled with its smallest node id. The edge count never grows, each step is an aggregation or
    a join whose skewed keys can be split, and a chain of ``n`` nodes takes about ``log n`` steps.
    """

    def contract_edges(
        edge_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in batches.rebatch_rows(edge_batches, edges_per_task):
            nodes, endpoints = np.unique(
                [table["high"], table["low"]], return_inverse=True
            )
            roots = nodes[local_connected_components(len(nodes), *endpoints)]
            yield pa.record_batch(
                {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
            )

    edges = edges_df.toDF("high", "low")
    while True:
        n_partitions = 1 + edges.count() // edges_per_task
        edges = materialize(
            edges.coalesce(n_partitions).mapInArrow(
                contract_edges, "high long, low long"
            )
        )
        if _has_converged(edges):
            return edges.toDF("node", "component")
        edges = materialize(_small_star(_large_star(edges)))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node id in its component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 and n > 1").count() == 0
