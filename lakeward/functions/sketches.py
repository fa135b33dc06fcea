"""Two-stage sketch aggregation that scales to scans with any number of tasks.

Every task sends its partial sketch of a group to that group's reducer, which a million tasks would overload.
Grouping by a salt first bounds the fan-in of both stages: the first merges a subset of the tasks per salt,
and the second merges the salted sketches per group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, spark_partition_id

NUM_SKETCH_SALTS = 1024


def sketch_salt() -> Column:
    """Return a salt that is constant within a partition, so each task still builds one sketch per group."""
    return (spark_partition_id() % NUM_SKETCH_SALTS).alias("lane")


def frequent_items_sketch(value: Column, max_items_tracked: int) -> Column:
    return call_function("approx_top_k_accumulate", value, lit(max_items_tracked))


def top_k_from_sketches(sketch: Column, k: int, max_items_tracked: int) -> Column:
    """Merge a group's sketches and return the ``item`` and estimated ``count`` of the ``k`` most frequent values."""
    merged_sketch = call_function(
        "approx_top_k_combine", sketch, lit(max_items_tracked)
    )
    return call_function("approx_top_k_estimate", merged_sketch, lit(k))
