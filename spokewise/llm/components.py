"""Distributed connected components over a graph of documents.

Each block of edges is first contracted locally. Components that span blocks are then merged with
the large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and
beyond" (2014), which converge in few iterations even for long chains. Every iteration is
materialized, so losing an executor requires recomputing at most one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.documents import DOC_KEY_TYPE
from spokewise.llm.groups import with_salted_totals
from spokewise.llm.runtime import blocks_of, map_batches, materialize

LINKS_PER_BLOCK = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``doc`` to its ``root``, the smallest key in its component, given a materialized
    edge list of document key pairs. Roots have no row of their own."""
    links = _contract_edges(links.toDF("doc", "root"))
    while not _is_star_forest(links):
        links = _contract_edges(
            materialize(_small_star(materialize(_large_star(links))))
        )
    return links


def _contract_edges(links: DataFrame) -> DataFrame:
    coalesced = links.coalesce(links.count() // LINKS_PER_BLOCK + 1)
    return materialize(
        map_batches(
            coalesced, _find_local_roots, f"doc {DOC_KEY_TYPE}, root {DOC_KEY_TYPE}"
        )
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for block in blocks_of(batches, LINKS_PER_BLOCK):
        endpoints = pa.concat_arrays(block.columns)
        keys = np.stack([field.to_numpy() for field in endpoints.flatten()], axis=1)
        _, first_idx, node_ids = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        roots = np.arange(len(first_idx))
        edges = node_ids.reshape(2, -1)
        while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        children = np.flatnonzero(roots != np.arange(len(roots)))
        yield [
            endpoints.take(first_idx[children]),
            endpoints.take(first_idx[roots[children]]),
        ]


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every document has exactly one root and no root is itself a child."""
    endpoints = links.select("doc", F.lit(1).alias("child")).union(
        links.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("doc").agg(
        F.max("child").alias("child"), F.count("*").alias("n")
    )
    return degrees.where("child = 1 AND n > 1").count() == 0


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = links.union(links.select("root", "doc")).toDF("centre", "doc")
    neighbours = with_salted_totals(
        symmetric_edges, "centre", spread_by="doc", least=F.min("doc")
    )
    return neighbours.where("doc > centre").select(
        "doc", F.least("least", "centre").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    neighbours = with_salted_totals(links, "doc", spread_by="root", least=F.min("root"))
    child = F.when(F.col("root") == F.col("least"), F.col("doc")).otherwise(
        F.col("root")
    )
    return neighbours.select(
        child.alias("doc"), F.col("least").alias("root")
    ).distinct()
