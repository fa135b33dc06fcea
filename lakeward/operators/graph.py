"""Graph algorithms implemented as iterative joins over a DataFrame of distinct edges (``source``, ``target``).

There is no depth limit. Each iteration is materialized to truncate lineage and survive executor loss,
and the intermediate tables are deleted once the result is materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from lakeward.frames import run_concurrently, union_all
from lakeward.operators.skew import lookup_join, salted_join
from lakeward.sizing import is_auto_broadcastable
from lakeward.workspace import Store, materialize, materialize_counting, scratch_tables

# Maximum size of a table of strides (shortcut edges), as a multiple of the original edge count.
MAX_STRIDE_GROWTH = 8
# Compact the frontiers into one table after this many iterations to keep the query plan small.
MAX_FRONTIERS = 32


def _rename_columns(df: DataFrame, **new_names: str) -> DataFrame:
    return df.withColumnsRenamed(new_names)


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("target").alias("source"), col("source").alias("target"))


def _double_strides(
    strides: DataFrame, max_rows: int, store: Store
) -> DataFrame | None:
    """Return node pairs two strides apart, or None if high-degree nodes would push the self-join past ``max_rows``."""
    endpoints = strides.select(
        posexplode(array("source", "target")).alias("arrives", "node")
    )
    pair_counts = endpoints.groupBy("node").agg(
        (F.sum("arrives").cast("double") * F.sum(1 - col("arrives"))).alias("pairs")
    )
    if (pair_counts.agg(F.sum("pairs")).first()[0] or 0) > max_rows:
        return None
    joined = salted_join(
        _rename_columns(strides, target="via"),
        _rename_columns(strides, source="via"),
        "via",
    )
    return store(joined.select("source", "target").distinct())


def _min_value_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min("value").alias("value"))


def _find_improved_values(
    messages: DataFrame, state: DataFrame, keys: Sequence[str], store: Store
) -> DataFrame:
    """Return the minimum message per key if it is below all of that key's values in ``state``.

    Only state rows whose key received a message are shuffled.
    """
    min_messages = _min_value_per_key(messages, keys)
    key = struct(*keys)
    current = state.select(key.alias("held_key"), col("value").alias("held"))
    if not is_auto_broadcastable(current):
        min_messages = store(min_messages)
        current = current.join(min_messages, key == col("held_key"), "left_semi")
    return min_messages.join(
        current, (key == col("held_key")) & (col("held") <= col("value")), "left_anti"
    )


def propagate_least(
    seeds: DataFrame, edges: DataFrame, step: int | None, by: Sequence[str] = ()
) -> DataFrame:
    """Propagate ``value`` from each ``node`` along the edges, keeping the minimum at each node.

    ``step`` is added per edge; with None, values of any orderable type propagate unchanged. Each ``by``
    group propagates independently. A negative step requires an acyclic graph.

    Each iteration follows strides: node pairs connected by a walk of a fixed length. That length doubles while
    the number of pairs stays small (path doubling), so a chain of n edges takes about log2(n) iterations. Once
    doubling stops, only changed values are propagated and materialized, with a final aggregation at the end.
    """
    keys = [*by, "node"]
    max_rows = MAX_STRIDE_GROWTH * edges.count()
    is_improved = ~col("value").eqNullSafe(col("held"))
    state, next_strides, stride_length = seeds, edges, 0

    def send_messages(senders: DataFrame) -> DataFrame:
        messages = salted_join(
            senders.select(*by, col("node").alias("source"), "value"), strides, "source"
        )
        new_value = (
            col("value") if step is None else col("value") + step * stride_length
        )
        return messages.select(
            *by, col("target").alias("node"), new_value.alias("value")
        )

    with scratch_tables(edges.sparkSession) as store:
        while next_strides is not None:
            strides, stride_length = next_strides, 2 * stride_length or 1
            next_state = (
                state.select(*keys, "value", col("value").alias("held"))
                .unionByName(send_messages(state), allowMissingColumns=True)
                .groupBy(*keys)
                .agg(F.min("value").alias("value"), F.min("held").alias("held"))
            )
            run_iteration = partial(
                materialize_counting, next_state, count_if(is_improved), store
            )
            tasks = [run_iteration, partial(_double_strides, strides, max_rows, store)]
            (state, improved_count), next_strides = run_concurrently(
                edges.sparkSession, tasks
            )
            if not improved_count:
                return materialize(state.drop("held"))

        frontier, state_dfs = state.filter(is_improved), [state.drop("held")]
        while improved_count:
            updates = _find_improved_values(
                send_messages(frontier), union_all(state_dfs), keys, store
            )
            frontier, improved_count = materialize_counting(
                updates, F.count("*"), store
            )
            state_dfs.append(frontier)
            if len(state_dfs) > MAX_FRONTIERS:
                state_dfs = [store(_min_value_per_key(union_all(state_dfs), keys))]
        return materialize(_min_value_per_key(union_all(state_dfs), keys))


def compute_shortest_hops(
    start_nodes: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum ``hops`` to each ``node`` reachable from a group's start nodes, excluding the start nodes."""
    distances = propagate_least(start_nodes.withColumn("value", lit(0)), edges, 1, by)
    return _rename_columns(distances.filter(col("value") > 0), value="hops")


def extract_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` in the edges, with ``has_input`` and ``has_output`` flags."""
    endpoints = edges.select(
        posexplode(array("source", "target")).alias("arrives", "node")
    )
    return endpoints.groupBy("node").agg(
        (F.max("arrives") == 1).alias("has_input"),
        (F.min("arrives") == 0).alias("has_output"),
    )


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each endpoint's ``label`` as ``source_label`` and ``target_label``, null for unlabeled nodes."""
    for endpoint in ("source", "target"):
        lookup = labels.select(
            col("node").alias(endpoint), col("label").alias(f"{endpoint}_label")
        )
        edges = lookup_join(edges, lookup, [endpoint])
    return edges


def contracted(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract nodes by label, dropping self-loops and duplicate edges. Unlabeled nodes keep their own ID."""
    endpoints = [
        coalesce(f"{endpoint}_label", endpoint).alias(endpoint)
        for endpoint in ("source", "target")
    ]
    return (
        _join_endpoint_labels(edges, labels)
        .select(*endpoints)
        .filter(col("source") != col("target"))
        .distinct()
    )


def _random_rank(node: Column, seed: int) -> Column:
    """Return a deterministic pseudorandom sort key, so that no node ID scheme triggers worst-case behavior."""
    return struct(xxhash64(lit(seed), node).alias("rank"), node.alias("node"))


def _relabel_by_min_node(members: DataFrame) -> DataFrame:
    """Replace each arbitrary ``label`` with the component's minimum ``node``, and add the component ``size``."""
    components = materialize(
        members.groupBy("label").agg(
            F.min("node").alias("least"), F.count("*").alias("size")
        )
    )
    return lookup_join(members, components, ["label"], "inner").select(
        "node", col("least").alias("label"), "size"
    )


def _label_by_two_hop_min_rank(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``label`` to the node with the lowest random rank within two hops."""
    undirected_edges = edges.union(_reverse_edges(edges))
    endpoint_ranks = [
        _random_rank(col(endpoint), seed) for endpoint in ("source", "target")
    ]
    one_hop_min = undirected_edges.groupBy("target").agg(
        F.min(least(*endpoint_ranks)).alias("first")
    )
    grouped_by_node = lookup_join(undirected_edges, one_hop_min, ["target"]).groupBy(
        col("source").alias("node")
    )
    return grouped_by_node.agg(F.min("first")["node"].alias("label"))


def find_connected_components(
    edges: DataFrame,
    assign_labels: Callable[[DataFrame, int], DataFrame] = _label_by_two_hop_min_rank,
) -> DataFrame:
    """Find weakly connected components, returning each ``node`` with its component's minimum node (``label``) and ``size``.

    Uses randomized contraction: every node merges into a random nearby node until no edges remain. The graph
    shrinks by a constant factor per iteration and never gains edges (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). A two-hop neighborhood contracts a hub and all its neighbors
    in one iteration, whereas a one-hop neighborhood would only halve them.

    A custom ``assign_labels`` takes the edges and a seed, and must ``label`` each ``node`` with a node connected to it.
    """
    label_mappings = []
    with scratch_tables(edges.sparkSession) as store:
        for seed in count():
            label_mappings.append(store(assign_labels(edges, seed)))
            edges, edge_count = materialize_counting(
                contracted(edges, label_mappings[-1]), F.count("*"), store
            )
            if not edge_count:
                break

        members = label_mappings.pop()
        while label_mappings:
            final_labels = members.select(
                col("node").alias("label"), col("label").alias("final")
            )
            members = lookup_join(label_mappings.pop(), final_labels, ["label"]).select(
                "node", coalesce("final", "label").alias("label")
            )
            if label_mappings:
                members = store(members)
        return _relabel_by_min_node(materialize(members))


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Find strongly connected components of more than one node, returning each ``node`` with its
    component's minimum node (``label``) and ``size``.

    Nodes are ranked randomly, and each finds its lowest-ranked ancestor and descendant. If these are the
    same node, it belongs to that node's component. All members of a component share both values, so edges
    whose endpoints differ cannot be on a cycle and are dropped before the next iteration.
    """
    components = []
    for seed in count():
        internal_nodes = extract_nodes(edges).filter(
            col("has_input") & col("has_output")
        )
        internal_nodes = materialize(
            internal_nodes.select("node", lit(True).alias("label"))
        )
        trimmed_edges = _join_endpoint_labels(edges, internal_nodes).filter(
            col("source_label") & col("target_label")
        )
        edges, edge_count = materialize_counting(
            trimmed_edges.select("source", "target"), F.count("*")
        )
        if not edge_count:
            break

        seeds = internal_nodes.select(
            "node", _random_rank(col("node"), seed).alias("value")
        )
        searches = [
            partial(propagate_least, seeds, search_edges, None)
            for search_edges in (edges, _reverse_edges(edges))
        ]
        upstream, downstream = run_concurrently(edges.sparkSession, searches)
        min_ranks = _rename_columns(upstream, value="up").join(
            _rename_columns(downstream, value="down"), "node"
        )
        labels = materialize(
            min_ranks.select("node", struct("up", "down").alias("label"))
        )
        resolved_nodes = labels.filter(col("label.up") == col("label.down"))
        components.append(
            resolved_nodes.select("node", col("label.up.node").alias("label"))
        )
        is_unresolved = (col("source_label") == col("target_label")) & (
            col("source_label.up") != col("source_label.down")
        )
        edges = materialize(
            _join_endpoint_labels(edges, labels)
            .filter(is_unresolved)
            .select("source", "target")
        )

    empty_labels = edges.select(
        col("source").alias("node"), col("source").alias("label")
    )
    return _relabel_by_min_node(
        materialize(union_all([empty_labels, *components]))
    ).filter(col("size") > 1)


def compute_longest_paths(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a DAG with its ``depth``: the number of edges on the longest path to it."""
    seeds = materialize(extract_nodes(edges).select("node", lit(0).alias("value")))
    return propagate_least(seeds, edges, -1).select(
        "node", (-col("value")).alias("depth")
    )
