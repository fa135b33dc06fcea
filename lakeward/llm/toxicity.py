"""A convolutional toxicity classifier with per-language decision thresholds.

Hashed word embeddings pass through convolution filters of several widths, followed by global max
pooling (Kim, "Convolutional Neural Networks for Sentence Classification", 2014). A single insult
therefore carries the same weight in a long document as in a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
)

from lakeward.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    mix64,
)
from lakeward.llm.texts import TextBatch, with_text_results
from lakeward.llm.training import TrainingExamples, sample_examples, sigmoid
from lakeward.operators.skew import lookup_join
from lakeward.workspace import materialize

BUCKET_BITS = 19
DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# Each word is hashed twice so that a single collision can't make it toxic. Prefixes of these lengths are also hashed.
STEM_BYTES = (4, 5)
DEFAULT_THRESHOLD = 0.5

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_POSITIONS_AT_ONCE = 2**18
_IS_LETTER_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_FILTER_WIDTH_MASK = (
    np.arange(_MAX_FILTER_WIDTH * DIMENSIONS)
    < DIMENSIONS * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)


def _embedding_rows(vocabulary: TextBatch) -> np.ndarray:
    """Return the indices of the embedding rows that are summed to form each word's vector."""
    hashes = vocabulary.hashes()
    feature_hashes = [hashes, mix64(hashes)]
    stems = np.zeros(len(vocabulary), np.uint64)
    for position in range(max(STEM_BYTES)):
        byte_values = vocabulary.data.take(
            vocabulary.offsets[:-1] + position, mode="clip"
        ) * (vocabulary.lengths > position)
        stems = (stems << np.uint64(8)) | byte_values
        if position + 1 in STEM_BYTES:
            feature_hashes.append(mix64(stems))
    return (
        (np.stack(feature_hashes, axis=1) * GOLDEN_RATIO_64)
        >> np.uint64(64 - BUCKET_BITS)
    ).view(np.int64)


class _SequenceBatch:
    """A batch of texts concatenated into one word sequence, padded so that no filter spans two texts."""

    def __init__(self, texts: TextBatch):
        words = texts.lowered().words(_IS_LETTER_BYTE)
        self.rows = _embedding_rows(words.vocabulary)
        self.blank = len(self.rows)
        self.offsets = lengths_to_offsets(words.counts + _MAX_FILTER_WIDTH)
        self.ids = np.full(self.offsets[-1] + _MAX_FILTER_WIDTH - 1, self.blank)
        self.ids[concat_ranges(self.offsets[:-1], words.counts)] = words.ids

    def windows(self) -> np.ndarray:
        """Return the sliding window of word ids at each position, sized for the widest filter."""
        return np.lib.stride_tricks.sliding_window_view(self.ids, _MAX_FILTER_WIDTH)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def word_vectors(self, sequences: _SequenceBatch) -> np.ndarray:
        vectors = np.zeros((sequences.blank + 1, DIMENSIONS), np.float32)
        for rows in sequences.rows.T:
            vectors[:-1] += self.embeddings.take(rows, axis=0)
        return vectors

    def convolve(
        self, sequences: _SequenceBatch, vectors: np.ndarray, first: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input windows and each filter's feature map for positions ``first:end``."""
        inputs = vectors.take(sequences.windows()[first:end], axis=0).reshape(
            -1, _MAX_FILTER_WIDTH * DIMENSIONS
        )
        feature_maps = self.filters @ inputs.T
        pad_positions = (
            sequences.offsets[1:, None] - np.arange(1, _MAX_FILTER_WIDTH)
        ).ravel()
        feature_maps[
            :, pad_positions[(pad_positions >= first) & (pad_positions < end)] - first
        ] = -np.inf
        return inputs, feature_maps

    def activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled.T + self.filter_bias, 0)

    def scores(self, texts: TextBatch) -> np.ndarray:
        """Score each text, max pooling over a bounded number of positions at a time regardless of text length."""
        sequences = _SequenceBatch(texts)
        vectors = self.word_vectors(sequences)
        offsets = sequences.offsets
        pooled = np.full((len(self.filters), len(texts)), -np.inf, np.float32)
        for first in range(0, offsets[-1], _POSITIONS_AT_ONCE):
            end = min(first + _POSITIONS_AT_ONCE, offsets[-1])
            text_slice = slice(
                np.searchsorted(offsets, first, "right") - 1,
                np.searchsorted(offsets, end),
            )
            _, feature_maps = self.convolve(sequences, vectors, first, end)
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(offsets[text_slice] - first, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], chunk_max)
        return sigmoid(self.activations(pooled) @ self.output + self.output_bias)


def _compute_label_affinity(examples: TrainingExamples) -> np.ndarray:
    """For each embedding row, compute how far the toxic rate of the texts using it exceeds the base rate."""
    doc_counts = np.zeros((2, 2**BUCKET_BITS))
    for texts, labels in examples.slices():
        sequences = _SequenceBatch(texts)
        text_indices = offsets_to_row_indices(sequences.offsets)
        word_ids = sequences.ids[: sequences.offsets[-1]]
        is_word = word_ids != sequences.blank
        pairs = np.sort(
            (
                (text_indices[is_word, None] << BUCKET_BITS)
                | sequences.rows[word_ids[is_word]]
            ).ravel()
        )
        pairs = pairs[run_start_mask(pairs)]
        np.add.at(
            doc_counts, (labels[pairs >> BUCKET_BITS], pairs & (2**BUCKET_BITS - 1)), 1
        )
    # Discount the count by one to avoid overfitting to words that occur in only one toxic text.
    toxic_rate = np.maximum(doc_counts[1] - 1, 0) / (doc_counts.sum(axis=0) + 2)
    return np.maximum(
        toxic_rate - examples.labels.sum() / max(len(examples.labels), 1), 0
    )


def _initialize_model(
    examples: TrainingExamples, rng: np.random.Generator
) -> ToxicityModel:
    """Initialize the first embedding dimension to each row's label affinity, and weight the filters toward it.

    Max pooling backpropagates to only one position per filter, so a random initialization seldom learns rare words.
    """
    embeddings = rng.normal(0, 0.01, (2**BUCKET_BITS, DIMENSIONS))
    embeddings[:, 0] = _compute_label_affinity(examples)
    filters = rng.normal(0, 0.1, _FILTER_WIDTH_MASK.shape)
    filters[:, ::DIMENSIONS] = rng.uniform(0.5, 1, (len(filters), _MAX_FILTER_WIDTH))
    filters[:, DIMENSIONS::DIMENSIONS] *= 0.3
    bias = -rng.uniform(0.2, 1.2, len(filters))
    prior_log_odds = np.diff(np.log(np.bincount(examples.labels, minlength=2) + 1.0))
    params = (
        embeddings,
        filters * _FILTER_WIDTH_MASK,
        bias,
        np.full(len(filters), 0.2),
        prior_log_odds,
    )
    return ToxicityModel(*(param.astype(np.float32) for param in params))


def _gradient_step(
    model: ToxicityModel, texts: TextBatch, labels: np.ndarray, rate: float
) -> None:
    """Update the model in place with one gradient descent step on the batch's cross-entropy loss."""
    sequences = _SequenceBatch(texts)
    inputs, feature_maps = model.convolve(
        sequences, model.word_vectors(sequences), 0, sequences.offsets[-1]
    )
    activations = model.activations(
        np.maximum.reduceat(feature_maps, sequences.offsets[:-1], axis=1)
    )
    grad_logits = (
        sigmoid(activations @ model.output + model.output_bias) - labels
    ) / len(labels)
    grad_pooled = np.outer(grad_logits, model.output) * (activations > 0)

    spans = zip(sequences.offsets, sequences.offsets[1:])
    max_positions = np.stack(
        [start + feature_maps[:, start:end].argmax(axis=1) for start, end in spans]
    )
    grad_words = (grad_pooled[:, :, None] * model.filters).reshape(-1, DIMENSIONS)
    word_ids = sequences.windows()[max_positions].ravel()
    is_word = word_ids != sequences.blank
    np.subtract.at(
        model.embeddings,
        sequences.rows[word_ids[is_word]],
        (rate * grad_words[is_word, None]).astype(np.float32),
    )
    model.filters -= (
        rate
        * np.einsum("tf,tfi->fi", grad_pooled, inputs[max_positions])
        * _FILTER_WIDTH_MASK
    )
    model.filter_bias -= rate * grad_pooled.sum(axis=0)
    model.output -= rate * grad_logits @ activations
    model.output_bias -= rate * grad_logits.sum()


def fit_toxicity_model(
    examples: TrainingExamples,
    min_steps: int = 500,
    batch_size: int = 16,
    rate: float = 0.5,
    seed: int = 0,
) -> ToxicityModel:
    """Train all layers with mini-batch SGD over all examples, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    num_steps = examples.steps(min_steps, batch_size)
    model = _initialize_model(examples, rng)
    for step, (texts, labels) in enumerate(
        examples.batches(num_steps, batch_size, rng)
    ):
        _gradient_step(model, texts, labels, rate * (1 - step / num_steps))
    return model


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 * 2**20,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text in total.

    ``labels`` has ``doc_id`` and ``label``, as returned by :func:`lakeward.llm.training.get_training_labels`.
    With no training examples, the model scores every text 0.5.
    """
    return fit_toxicity_model(sample_examples(docs, labels, max_rows, max_bytes))


def with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, using the full text as the only input.

    Null and empty texts get the same score as a text that activates no filter. Duplicate rows get
    identical scores.
    """
    return with_text_results(
        docs, lambda texts: {"score": model.scores(texts)}, "score double"
    )


def tune_language_thresholds(
    scored_df: DataFrame, labels: DataFrame, min_toxic: int = 10, num_bins: int = 100
) -> DataFrame:
    """For each ``lang``, find the ``threshold`` on ``score`` that maximizes F1 over all its labelled documents.

    Thresholds are multiples of ``1 / num_bins``, and ties go to the one closest to the default.
    Null languages and those with fewer than ``min_toxic`` toxic examples are omitted.
    """
    labelled_df = (
        scored_df.select("doc_id", "lang", "score")
        .filter(col("lang").isNotNull())
        .join(labels, "doc_id")
    )
    histogram_df = labelled_df.groupBy(
        "lang", floor(col("score") * num_bins).alias("level")
    ).agg(count("*").alias("texts"), F.sum("label").alias("toxic"))
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("level"))
    # All thresholds between this bin and the next lower non-empty bin flag the same texts.
    min_level = coalesce(lead("level").over(desc_window), lit(0)) + 1
    level = least(
        "level", greatest(min_level, lit(round(DEFAULT_THRESHOLD * num_bins)))
    )
    total_toxic = F.sum("toxic").over(lang_window)
    candidates_df = histogram_df.select(
        "lang",
        total_toxic.alias("all_toxic"),
        (level / num_bins).alias("threshold"),
        (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("texts").over(desc_window) + total_toxic)
        ).alias("f1"),
    )
    sort_key = struct("f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    eligible_df = candidates_df.filter(
        (col("all_toxic") >= min_toxic) & (col("threshold") > 0)
    )
    return eligible_df.groupBy("lang").agg(
        max_by("threshold", sort_key).alias("threshold")
    )


def with_toxicity_flag(scored_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each row's per-language ``threshold`` (or the default), and ``flagged`` for ``score >= threshold``."""
    joined_df = lookup_join(
        scored_df.drop("threshold"), materialize(thresholds), ["lang"]
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return joined_df.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )
