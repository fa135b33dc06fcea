"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are randomly ordered into a word stream, which is split into fixed-size blocks.
Slot i of the mix is assigned to the source whose cumulative weight interval contains the i-th van der
Corput point, and a source's n-th slot gets its n-th block. Every window of the mix therefore stays close
to the target proportions, whereas random sampling would deviate by the square root of the window length.

No table is collected or broadcast without a size check, and even a very large source is spread across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lakeward.llm.texts import word_count
from lakeward.operators.ordering import with_running_total
from lakeward.operators.skew import lookup_join
from lakeward.workspace import materialize

# Bin size, in points, used to turn the range join between points and source intervals into an equi-join.
_CELL = 1024


@dataclass(frozen=True)
class MixPlan:
    """The DataFrames that define a mix. Each has ``source_key``, a non-null join key derived from the source.

    ``documents``: ``row``, ``doc_id``, ``source`` and ``size`` in words.
    ``sources``: ``source``, ``source_size``, ``weight`` and ``target``.
    ``pieces``: spans of ``words`` words from position ``start`` of document ``row``, placed at ``offset`` in
    a ``slot`` for a given ``epoch``. Sorting by slot and offset gives the mix; slot numbers have gaps.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its ``source_size``, ``target``, words ``taken`` and number of ``uses``.

        ``slots`` lists the schedule slot in which each use starts.
        """
        start_slots = sort_array(collect_list(when(col("start") == 0, col("slot"))))
        doc_usage = self.pieces.groupBy("row").agg(
            F.sum("words").alias("taken"), start_slots.alias("slots")
        )
        enriched = lookup_join(
            self.documents.join(doc_usage, "row", "left"),
            self.sources.drop("source"),
            ["source_key"],
        )
        slots = coalesce("slots", array())
        count_cols = zeroifnull("taken").alias("taken"), size(slots).alias("uses")
        return enriched.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            *count_cols,
            "source",
            slots.alias("slots"),
        )


def _source_key() -> Column:
    """Return a non-null key that sorts sources by code point, nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
        "source_key"
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key()).agg(
            F.max(col("weight").cast("double")).alias("weight")
        )
        return sources.join(source_weights, "source_key", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    ranked = with_running_total(
        sources.withColumn("one", lit(1)), [], ["source_key"], "one"
    )
    weight_array = array(*(lit(max(0.0, float(weight))) for weight in weights))
    return ranked.select(
        *sources.columns,
        weight_array[col("total_before") % len(weights)].alias("weight"),
    )


def _with_targets(sources: DataFrame, share: float, max_uses: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    cap = col("source_size") * max_uses
    words_per_weight = 0.0
    n_capped = None
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        totals = sources.agg(
            F.sum("source_size").alias("words"),
            zeroifnull(F.sum(when(is_capped, cap))).alias("placed"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
            count_if(is_capped).alias("full"),
        ).first()
        if totals.full == n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight,
            (share * totals.words - totals.placed) / totals.open_weight,
        )
        n_capped = totals.full


def _van_der_corput(slot: Column, bits: int) -> Column:
    """Reverse the slot's bits, giving its van der Corput point scaled by ``2 ** bits``."""
    return sum(
        shiftleft(shiftright(slot, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )


def _build_schedule(quotas: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of each source.

    A source's interval has one point per block. The first 2^k points are a permutation of the integers below
    2^k, so each source gets exactly one slot per block. Slots whose point is past the last interval are unused.
    """
    blocks = quotas.select(
        "source_key",
        _int_div(col("quota") + block_words - 1, block_words).alias("blocks"),
    )
    intervals = materialize(
        with_running_total(
            blocks.filter(col("blocks") > 0), [], ["source_key"], "blocks"
        )
    )
    bits = (intervals.agg(F.max("total")).first()[0] or 1).bit_length()
    first = col("total_before")
    last = col("total_before") + col("blocks") - 1
    binned_intervals = intervals.withColumn(
        "cell", explode(sequence(_int_div(first, _CELL), _int_div(last, _CELL)))
    )

    points = (
        quotas.sparkSession.range(2**bits)
        .toDF("slot")
        .withColumn("point", _van_der_corput(col("slot"), bits))
    )
    candidates = points.withColumn("cell", _int_div(col("point"), _CELL)).join(
        binned_intervals, "cell"
    )
    slots = candidates.filter(col("point").between(first, last)).select(
        "source_key", "slot", lit(1).alias("one")
    )
    ranked = with_running_total(slots, ["source_key"], ["slot"], "one")
    return ranked.select("source_key", col("total_before").alias("block"), "slot")


def _split_into_blocks(
    documents: DataFrame, quotas: DataFrame, block_words: int, max_uses: int, seed: int
) -> DataFrame:
    """Return the document spans in each ``block`` of a source's word stream, truncated at its quota."""
    shuffled = documents.filter(col("size") > 0).withColumn(
        "rank", xxhash64(lit(seed), "doc_id")
    )
    with_offsets = with_running_total(
        shuffled, ["source_key"], ["rank", "size", "row"], "size"
    )
    doc_epochs = (
        lookup_join(with_offsets, quotas, ["source_key"])
        .withColumn("epoch", explode(sequence(lit(0), lit(max_uses - 1))))
        .withColumn("from", col("epoch") * col("total") + col("total_before"))
        .withColumn("to", least(col("from") + col("size"), "quota"))
        .filter(col("from") < col("to"))
    )
    blocks = sequence(
        _int_div(col("from"), block_words), _int_div(col("to") - 1, block_words)
    )
    block_start = col("block") * block_words
    span_start = greatest("from", block_start)
    span_end = least("to", block_start + block_words)
    return doc_epochs.withColumn("block", explode(blocks)).select(
        "source_key",
        "block",
        "row",
        "doc_id",
        "epoch",
        (span_start - col("from")).alias("start"),
        (span_end - span_start).alias("words"),
        (span_start - block_start).alias("offset"),
    )


def plan_source_mix(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame,
    share: float = 1.0,
    max_uses: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix whose size is ``share`` times the word count of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing, null or negative weights
    count as zero, or a sequence assigned round-robin to the sources in code point order. A null source is
    treated as a separate source and sorts last. Each target is capped at ``max_uses`` times the source's
    size; the excess is redistributed by weight to sources with remaining capacity.

    Each source contributes its target, rounded to a whole word, and uses all its documents before repeating
    any. Documents with no words are never selected. Duplicate rows count as separate documents, and rows
    with a null id are dropped. The mix is deterministic for a given input and seed.
    """
    doc_sizes = docs.filter(col("doc_id").isNotNull()).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "source",
        _source_key(),
        word_count(col("text")).alias("size"),
    )
    documents = materialize(doc_sizes)
    source_sizes = materialize(
        documents.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
    )
    sources = _with_targets(
        materialize(_with_weights(source_sizes, weights)), share, max_uses
    )
    quotas = sources.select("source_key", F.round("target").cast("long").alias("quota"))
    blocks = _split_into_blocks(
        documents.drop("source"), quotas, block_words, max_uses, seed
    )
    pieces = blocks.join(
        _build_schedule(quotas, block_words), ["source_key", "block"]
    ).drop("block")
    return MixPlan(documents, sources, pieces)


def apply_source_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the rows of ``docs``, repeated once per use in the mix and sorted by each use's start position.

    The document that crosses a source's target is not truncated. Rows that share an id are each repeated as
    many times as the most used of them, at the earliest position any of them has in that epoch.
    """
    starts_by_epoch = mix.pieces.filter(col("start") == 0).groupBy("doc_id", "epoch")
    positions = starts_by_epoch.agg(F.min(struct("slot", "offset")).alias("place"))
    doc_structs = docs.select(col("doc_id").cast("long"), struct("*").alias("document"))
    return doc_structs.join(positions, "doc_id").orderBy("place").select("document.*")
