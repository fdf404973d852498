"""Connected components, based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).

Each iteration alternates between contracting components within a partition and the paper's large-star
step. Neither adds edges, and a path of any length shrinks by a constant factor per iteration.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, least, posexplode

from shipmatch.operators.joins import lookup
from shipmatch.scratch import materialize
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

LINKS_SCHEMA = "node bigint, parent bigint"
ARROW_BATCHES_PER_CHUNK = 200


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root``, the smallest node in its connected component.

    Each input edge must point from a ``node`` to a smaller ``parent``. Root nodes have no row in the result.
    """
    while True:
        forest = materialize(
            edges.select("node", "parent")
            .hint("rebalance", "node")
            .mapInArrow(_contract_links, LINKS_SCHEMA)
        )
        if _is_star_forest(forest):
            return forest.withColumnRenamed("parent", "root")
        edges = _compress_paths(forest)


def build_spanning_stars(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Reduce undirected edges to one edge from each non-root node to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    left, right = np.split(indices, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    is_child = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root][is_child]})


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into spanning stars, one bounded chunk at a time."""
    while chunk := list(islice(batches, ARROW_BATCHES_PER_CHUNK)):
        yield build_spanning_stars(
            *(column.to_numpy() for column in pa.Table.from_batches(chunk).columns)
        )


def _compress_paths(forest: DataFrame) -> DataFrame:
    grandparents = forest.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    return lookup(forest, grandparents, ["parent"]).select(
        "node", least("parent", "grandparent").alias("parent")
    )


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = forest.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    return (
        endpoints.groupBy("id")
        .agg(((F.max("is_child") == 1) & (count("*") > 1)).alias("deep"))
        .filter("deep")
        .isEmpty()
    )
