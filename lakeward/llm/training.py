"""Shared classifier training utilities: holdout split, size-limited sampling and mini-batching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, xxhash64, zeroifnull

from lakeward.frames import column, create_local_df
from lakeward.llm.arrays import slice_by_size
from lakeward.llm.texts import SLICE_BYTES, TextBatch, select_docs_with_id

NUM_FOLDS = 5


@dataclass(frozen=True)
class TrainingExamples:
    """Untruncated texts with binary (0 or 1) labels."""

    texts: list[bytes]
    labels: np.ndarray

    def take(self, indices: np.ndarray) -> tuple[TextBatch, np.ndarray]:
        return TextBatch.of([self.texts[i] for i in indices]), self.labels[indices]

    def slices(self) -> Iterator[tuple[TextBatch, np.ndarray]]:
        """Iterate over all examples once, in slices of about ``SLICE_BYTES`` of text."""
        indices = np.arange(len(self.texts))
        return (
            self.take(indices[row_slice])
            for row_slice in slice_by_size(list(map(len, self.texts)), SLICE_BYTES)
        )

    def steps(self, min_steps: int, batch_size: int) -> int:
        """Return the number of mini-batches in one epoch, or ``min_steps`` if that is greater."""
        return max(min_steps, -(-len(self.texts) // batch_size))

    def batches(
        self, num_steps: int, batch_size: int, rng: np.random.Generator
    ) -> Iterator[tuple[TextBatch, np.ndarray]]:
        """Yield ``num_steps`` mini-batches, reshuffling the examples at the start of each epoch."""
        remaining = np.empty(0, np.int64)
        for _ in range(num_steps if self.texts else 0):
            if not len(remaining):
                remaining = rng.permutation(len(self.texts))
            yield self.take(remaining[:batch_size])
            remaining = remaining[batch_size:]


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation. False for a null id."""
    return (crc32(doc_id.cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(0)


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents outside the holdout set whose ``label_col`` is 0 or 1.

    If a document has multiple labels, the maximum is used.
    """
    typed_df = labels.select(
        col("doc_id").cast("long"), column(label_col).try_cast("int").alias("label")
    )
    is_eligible = (
        col("doc_id").isNotNull()
        & col("label").isin(0, 1)
        & ~is_held_out(col("doc_id"))
    )
    return (
        typed_df.filter(is_eligible)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> TrainingExamples:
    """Collect a deterministic sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    Ids are sampled first, so no text is shuffled and only the sampled texts are collected to the driver.
    Identical texts are deduplicated, keeping the label of the smallest id.
    """
    texts_df = select_docs_with_id(docs)
    sizes_df = texts_df.groupBy("doc_id").agg(
        zeroifnull(F.sum(length("text"))).alias("bytes")
    )
    sampled_rows, remaining_bytes = [], max_bytes
    for row in (
        sizes_df.join(labels, "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .take(max_rows)
    ):
        if row.bytes <= remaining_bytes:
            sampled_rows.append((row.doc_id, row.label))
            remaining_bytes -= row.bytes

    sampled_ids_df = create_local_df(
        docs.sparkSession, sampled_rows, "doc_id long, label int"
    )
    sample = texts_df.join(broadcast(sampled_ids_df), "doc_id").toArrow()
    rows = zip(
        sample["doc_id"].to_pylist(),
        TextBatch.of(sample["text"]),
        sample["label"].to_pylist(),
    )
    label_by_text: dict[bytes, int] = {}
    for _, text, label in sorted(rows):
        label_by_text.setdefault(text, label)
    return TrainingExamples(
        list(label_by_text), np.array(list(label_by_text.values()), np.int64)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to positive-class probabilities, equivalent to a two-class softmax."""
    return 0.5 * (1 + np.tanh(0.5 * logits.astype(np.float64)))
