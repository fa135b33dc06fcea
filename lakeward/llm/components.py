"""Connected components for document graphs that consist mostly of pairs and stars.

A single pass labels each document with the minimum id among itself and its neighbours, which resolves nearly
every component. The remaining edges (bridges) connect different labels. Each task runs union-find on its own
bridges, the graph is contracted using the combined results, and this repeats until no bridges remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, min_by

from lakeward.llm.arrays import mix64
from lakeward.operators.graph import find_connected_components
from lakeward.sizing import estimate_size_bytes
from lakeward.workspace import Store

# Spark's default Arrow batch size is 10,000 rows, so a task runs union-find on a million edges at a time.
_MAX_BUFFERED_BATCHES = 100
# Roughly the stored size of that many edges. Smaller partitions hold few adjacent edges, which means more iterations.
TASK_BYTES = 8 * 2**20


def with_component_id(
    rows: DataFrame, components: DataFrame, node: str, name: str
) -> DataFrame:
    """Add the component id of column ``node`` as ``name``. Nodes missing from ``components`` use their own id."""
    joined = rows.join(components.toDF(node, name), node, "left")
    return joined.withColumn(name, coalesce(name, node))


def _union_find(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: link each root to the adjacent root of lowest random rank, then compress paths."""
    for edges in map(pa.Table.from_batches, batched(batches, _MAX_BUFFERED_BATCHES)):
        node_ids = np.concatenate(
            [edges[col_name].to_numpy() for col_name in ("source", "target")]
        )
        ranks, first_idx, endpoints = np.unique(
            mix64(mix64(node_ids) + seed), return_index=True, return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(ranks))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pa.record_batch(
            {
                "node": node_ids[first_idx],
                "label": node_ids[first_idx[roots]],
                "rank": ranks[roots].view(np.int64),
            }
        )


def _contract_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Label nodes by running union-find per partition. ``edges`` must be materialized so that its size is known."""
    partitioned = edges.repartition(1 + estimate_size_bytes(edges) // TASK_BYTES)
    roots = partitioned.mapInArrow(
        partial(_union_find, seed=seed), "node long, label long, rank long"
    )
    return roots.groupBy("node").agg(min_by("label", "rank").alias("label"))


def merge_components(
    rows: DataFrame, name: str, bridges: DataFrame, store: Store
) -> DataFrame:
    """Replace each component id in column ``name`` with the minimum reachable via ``bridges`` (``one``, ``another``)."""
    edges = store(
        bridges.select(col("one").alias("source"), col("another").alias("target"))
    )
    if edges.isEmpty():
        return rows
    merged = find_connected_components(edges, _contract_within_partitions).select(
        "node", "label"
    )
    return (
        with_component_id(rows, store(merged), name, "merged")
        .withColumn(name, col("merged"))
        .select(*rows.columns)
    )


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Return a materialized table of each ``node`` in ``links`` (``source``, ``target``) and its component ``label``.

    The label is the minimum node id in the component.
    """
    endpoint_cols = ["source", "target"]
    endpoints = links.select(
        explode(array(*endpoint_cols)).alias("node"),
        least(*endpoint_cols).alias("least"),
    )
    labels = store(endpoints.groupBy("node").agg(F.min("least").alias("label")))
    labelled_edges = with_component_id(
        with_component_id(links, labels, "source", "one"), labels, "target", "another"
    )
    return store(
        merge_components(
            labels, "label", labelled_edges.filter(col("one") != col("another")), store
        )
    )
