"""An exact filter for the pairs of shingle sets that could be linked, which stays selective on templated pages.

Put every set in one order, rare shingles first. Two linked sets have so much in common that their first common
shingle comes early in both (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008), so
each set is posted under its early shingles, and only sets under one key are compared.

Pages that are put together from stock parts have no rare shingles, and two steps keep their postings short:

- Shingles with the same holders, such as those of one stock sentence, are one *piece* that weighs their number.
- The second common piece of two linked sets comes early too, and so does the third. A crowded key is replaced by
  longer ones, each of which names a further piece, for as long as a count shows that this saves comparisons.

Every linked pair meets under the key that names its first common pieces, however long the keys have become.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lakeward.frames import union_all
from lakeward.llm.minhash import PARITY_WORDS, LshForest, compute_parity_sketches
from lakeward.llm.texts import TextBatch, map_texts
from lakeward.operators.skew import lookup_join, salted_join
from lakeward.workspace import Store, materialize_counting

# Longer keys are tried where a key proposes this many pairs for each row that they could take,
# and are kept if at most this share of its pairs is left.
PAIRS_PER_ROW = 4
MAX_REMAINING_RATIO = 0.75
# Fewer crowded pairs than this are compared in less time than the four jobs of a pass take.
MIN_PAIRS = 2**20


def shingle_sets(texts: DataFrame, forest: LshForest, store: Store) -> DataFrame:
    """A stored table of each text's ``doc_id``, ``group``, ``shingles``, their ``size`` and ``parity``, by ``row``."""

    def shingles(rows: pa.RecordBatch, part: TextBatch) -> dict[str, pa.Array]:
        hashes, offsets = forest.shingle_sets(part)
        sets = pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))
        parity = list(compute_parity_sketches(hashes, offsets))
        return {
            "doc_id": rows["doc_id"],
            "group": rows["group"],
            "shingles": sets,
            "parity": parity,
        }

    sets = map_texts(
        texts,
        shingles,
        "doc_id long, group long, shingles array<long>, parity array<long>",
    )
    return store(
        sets.withColumns(
            {
                "row": monotonically_increasing_id(),
                "size": F.size("shingles").cast("long"),
            }
        )
    )


def _build_shared_pieces(sets: DataFrame, store: Store) -> DataFrame:
    """The pieces that each set shares with another group. Copies within a group, however many, add none.

    ``place`` counts from the set's commonest piece, and ``left`` is the weight of this one and all commoner ones.
    """
    held = sets.select("row", "group", "size", explode("shingles").alias("shingle"))
    spread = held.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        bit_xor(xxhash64("row")).alias("piece"),
        (F.min("group") < F.max("group")).alias("far"),
    )
    shared = held.join(store(spread.filter("far").drop("far")), "shingle")
    pieces = shared.groupBy("row", "group", "size", "holders", "piece").agg(
        F.count("*").alias("weight")
    )
    order = Window.partitionBy("row").orderBy(desc("holders"), desc("piece"))
    left = F.sum("weight").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return store(
        pieces.withColumns({"place": row_number().over(order), "left": left}).drop(
            "holders"
        )
    )


def can_be_smaller_set(percent: int) -> Column:
    """Whether a posting can stand for the smaller set of a linked pair, which has less to spare than the larger."""
    return (100 + percent) * col("reach") >= 2 * percent * col("size")


def _max_key_extensions(percent: int) -> Column:
    """At most so many pieces can be the next common one, since each that is passed over lowers the reach."""
    spare = call_function("div", 100 * col("reach") - percent * col("size"), lit(100))
    return least("place", spare + 1).cast("int")


def _estimate_key_costs(posted: DataFrame, percent: int, *key: str) -> DataFrame:
    """For each key, its ``pairs`` across groups, the ``choices`` of its postings and its ``least_size``."""
    smaller = can_be_smaller_set(percent)
    groups = posted.groupBy(*key, "group").agg(
        F.count("*").cast("double").alias("sources"),
        count_if(smaller).alias("targets"),
        F.sum(_max_key_extensions(percent)).alias("choices"),
        F.min(when(smaller, col("size"))).alias("least_size"),
    )
    return groups.groupBy(*key).agg(
        (
            F.sum("sources") * F.sum("targets") - F.sum(col("sources") * col("targets"))
        ).alias("pairs"),
        F.sum("choices").alias("choices"),
        F.min("least_size").alias("least_size"),
    )


def _extend_prefix_keys(
    posted: DataFrame, pieces: DataFrame, percent: int
) -> DataFrame:
    """A posting for each piece that could be the next common one. Place 0, which has none, stands for no further."""
    places = explode(
        sequence(col("place") - _max_key_extensions(percent), col("place") - 1)
    )
    steps = posted.withColumn("place", places).join(
        pieces.drop("group", "size"), ["row", "place"], "left"
    )
    longer = steps.withColumns(
        {
            "parent": col("key"),
            "key": xxhash64("key", "piece"),
            "reach": col("matched") + zeroifnull("left"),
            "matched": col("matched") + zeroifnull("weight"),
        }
    )
    reach, size = col("reach"), col("size")
    possible = (100 * reach >= percent * size) & (
        (100 + percent) * reach >= percent * (size + col("least_size"))
    )
    return longer.filter(possible).drop("least_size", "piece", "weight", "left")


def build_prefix_postings(sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """The ``row``, ``group`` and ``size`` of each set under each ``key`` that could name its first common pieces.

    No overlap that begins with those pieces is greater than the posting's ``reach``.
    """
    pieces = _build_shared_pieces(sets, store)
    settled = []
    posted = pieces.withColumnsRenamed(
        {"piece": "key", "weight": "matched", "left": "reach"}
    )
    posted = posted.filter(100 * col("reach") >= percent * col("size"))
    is_crowded = (col("choices") > 0) & (col("pairs") > PAIRS_PER_ROW * col("choices"))
    while True:
        crowded, pairs = materialize_counting(
            _estimate_key_costs(posted, percent, "key").filter(is_crowded),
            F.sum("pairs"),
            store,
        )
        if pairs is None or pairs < MIN_PAIRS:
            break
        tried = lookup_join(
            posted, crowded.select("key", "least_size"), ["key"], "inner"
        )
        longer = store(_extend_prefix_keys(tried, pieces, percent))
        remaining = (
            _estimate_key_costs(longer, percent, "parent", "key")
            .groupBy("parent")
            .agg(F.sum("pairs"))
            .toDF("key", "rest")
        )
        paying = (
            crowded.join(remaining, "key")
            .filter(col("rest") <= MAX_REMAINING_RATIO * col("pairs"))
            .select("key")
        )
        replaced, count = materialize_counting(paying, F.count("*"), store)
        if not count:
            break
        settled.append(lookup_join(posted, replaced, ["key"], "left_anti"))
        posted = store(
            lookup_join(longer, replaced.toDF("parent"), ["parent"], "left_semi").drop(
                "parent"
            )
        )
    return union_all(
        [
            part.select("key", "row", "group", "size", "reach")
            for part in (*settled, posted)
        ]
    )


def find_prefix_candidates(
    texts: DataFrame, forest: LshForest, store: Store
) -> DataFrame:
    """All pairs of ``texts`` (``doc_id``, ``text``, ``group``) in different groups that could be linked.

    They come as ``source`` in group ``one`` and ``target`` in group ``another``. Variants that narrowly miss
    each other share keys as well; their parities rule most of them out before any text is moved.
    """
    percent = forest.min_percent
    sets = shingle_sets(texts, forest, store)
    probes = build_prefix_postings(sets, percent, store).join(
        sets.select("row", "doc_id", "parity"), "row"
    )
    probes = store(
        probes.select(
            "key", col("doc_id").alias("source"), "group", "size", "reach", "parity"
        )
    )

    smaller = probes.filter(can_be_smaller_set(percent))
    smaller = smaller.toDF(
        "key", "target", "other_group", "other_size", "other_reach", "other_parity"
    )
    smaller = smaller.withColumn("posting", struct("key", "other_group"))
    groups = smaller.groupBy("key", "other_group", "posting").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
        array(*(F.min(col("other_parity")[n]) for n in range(PARITY_WORDS))).alias(
            "other_parity"
        ),
        F.count("*").alias("members"),
    )
    overlap = least("reach", "other_reach")
    sizes = col("size") + col("other_size")
    possible = ((100 + percent) * overlap >= percent * sizes) & (
        col("other_size") <= col("size")
    )
    differing = sum(
        bit_count(col("parity")[n].bitwiseXOR(col("other_parity")[n]))
        for n in range(PARITY_WORDS)
    )
    close = (100 + percent) * differing <= (100 - percent) * sizes
    # A group with one member under the key has that member's parity, so a miss is known before it is stored.
    worth = (
        possible & (col("group") != col("other_group")) & ((col("members") > 1) | close)
    )
    across = salted_join(probes, store(groups), "key").filter(worth)
    across = store(
        across.select("posting", "source", "group", "size", "reach", "parity")
    )
    pairs = salted_join(across, smaller, "posting").filter(possible & close)
    return pairs.select(
        "source",
        "target",
        col("group").alias("one"),
        col("other_group").alias("another"),
    )
