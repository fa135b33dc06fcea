"""Split search queries into size-bounded blocks so that each block can be broadcast."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, collect_set, lit

from lakeward.operators.ordering import with_running_total
from lakeward.workspace import materialized


def iter_query_blocks(
    queries: DataFrame, key: str, size: Column, limit: int
) -> Iterator[pa.Table]:
    """Yield the queries as one or more Arrow tables.

    Each block's total ``size``, excluding the rows of its last ``key``, is less than ``limit``.
    """
    if (queries.agg(F.sum(size)).first()[0] or 0) <= limit:
        yield queries.toArrow()
        return
    key_sizes = with_running_total(
        queries.groupBy(key).agg(F.sum(size).alias("size")), [], [key], "size"
    )
    block_col = call_function("div", col("total_before"), lit(limit)).alias("block")
    # Range-partition by block so that reading one block skips the other blocks' files.
    with materialized(
        queries.join(key_sizes.select(key, block_col), key).repartitionByRange("block")
    ) as blocks_df:
        for block_id in sorted(blocks_df.agg(collect_set("block")).first()[0]):
            yield blocks_df.filter(col("block") == block_id).drop("block").toArrow()
