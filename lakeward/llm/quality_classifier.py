"""A quality classifier based on supervised subword embeddings.

A word vector is the mean of the learned embeddings of the hashed word and its character n-grams. A
document vector is the mean over its words, word bigrams and an end-of-text token, and a softmax over
it gives the score (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from lakeward.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    mix64,
)
from lakeward.llm.texts import SLICE_BYTES, TextBatch, with_text_results
from lakeward.llm.training import TrainingExamples, sample_examples, sigmoid

BUCKET_BITS = 18
DIMENSIONS = 8
NGRAM_BYTES = (2, 3, 4)

# Reserved rows after the hash buckets. All repeated-word bigrams share one row to generalise to unseen words.
_END_MARK = 2**BUCKET_BITS
_STUTTER = 2**BUCKET_BITS + 1
_NUM_EMBEDDING_ROWS = 2**BUCKET_BITS + 2


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * GOLDEN_RATIO_64) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def _iter_feature_rows(
    vocabulary: TextBatch, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (embedding rows, word ids) for all words and for the n-grams of the space-padded words.

    N-grams are generated in chunks of bounded size, regardless of word length.
    """
    yield _hash_to_bucket(hashes), np.arange(len(hashes))
    offsets = lengths_to_offsets(vocabulary.lengths + 2)
    padded = np.insert(
        vocabulary.data, np.repeat(vocabulary.offsets, 2)[1:-1], ord(" ")
    )
    for start in range(0, len(padded), SLICE_BYTES):
        chunk = padded[start : start + SLICE_BYTES + max(NGRAM_BYTES) - 1]
        ngrams = chunk.astype(np.uint64)
        word_ids = offsets_to_row_indices(np.clip(offsets, start, start + len(chunk)))
        for length in range(2, max(NGRAM_BYTES) + 1):
            ngrams = (ngrams[:-1] << np.uint64(8)) | chunk[length - 1 :]
            if length in NGRAM_BYTES:
                is_valid = word_ids[: len(ngrams)] == word_ids[length - 1 :]
                is_valid[SLICE_BYTES:] = False
                yield _hash_to_bucket(ngrams[is_valid]), word_ids[: len(ngrams)][
                    is_valid
                ]


class _MeanPooling:
    """Mean pooling of embedding rows for a batch of documents, with forward and backward passes."""

    def __init__(self, texts: TextBatch):
        self.words = words = texts.words()
        self.hashes = hashes = words.vocabulary.hashes()
        self.parts = 1 + sum(
            np.maximum(words.vocabulary.lengths + 3 - length, 0)
            for length in NGRAM_BYTES
        )

        next_ids = np.roll(words.ids, -1)
        self.pair_rows = _hash_to_bucket(mix64(hashes)[words.ids] + hashes[next_ids])
        self.pair_rows[words.ids == next_ids] = _STUTTER
        self.pair_rows[words.offsets[1:][words.counts > 0] - 1] = _END_MARK
        self.terms = np.maximum(2 * words.counts, 1)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average ``values`` (one per embedding row) per document. Documents with no words get the end-of-text value."""
        features = _iter_feature_rows(self.words.vocabulary, self.hashes)
        word_means = (
            sum(
                np.bincount(word_ids, values[rows], len(self.parts))
                for rows, word_ids in features
            )
            / self.parts
        )
        sums = row_sums(
            word_means[self.words.ids] + values[self.pair_rows], self.words.offsets
        )
        return np.where(self.words.counts > 0, sums, values[_END_MARK]) / self.terms

    def shares(self, errors: np.ndarray) -> np.ndarray:
        """Backpropagate per-document errors to the embedding rows (the transpose of :meth:`means`)."""
        term_grads = np.repeat(errors / self.terms, self.words.counts)
        word_grads = np.bincount(self.words.ids, term_grads) / self.parts
        row_grads = np.zeros(_NUM_EMBEDDING_ROWS)
        for rows, word_ids in _iter_feature_rows(self.words.vocabulary, self.hashes):
            np.add.at(row_grads, rows, word_grads[word_ids])
        np.add.at(row_grads, self.pair_rows, term_grads)
        row_grads[_END_MARK] += errors[self.words.counts == 0].sum()
        return row_grads


@dataclass
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def row_margins(self) -> np.ndarray:
        """Return each embedding row's logit margin for label 1 over label 0.

        The output layer is linear, so averaging these margins is equivalent to applying it to the averaged vectors.
        """
        return self.embeddings @ (self.output[1] - self.output[0]) + (
            self.bias[1] - self.bias[0]
        )

    def scores(self, texts: TextBatch) -> np.ndarray:
        return sigmoid(_MeanPooling(texts).means(self.row_margins()))


def fit_quality_model(
    examples: TrainingExamples,
    min_steps: int = 300,
    batch_size: int = 16,
    rate: float = 150.0,
    seed: int = 0,
) -> QualityModel:
    """Minimise cross-entropy with SGD over all examples, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    steps = examples.steps(min_steps, batch_size)
    direction = rng.normal(size=DIMENSIONS)
    direction /= np.linalg.norm(direction)
    prior = np.log(np.bincount(examples.labels, minlength=2) + 1.0)
    model = QualityModel(
        np.zeros((_NUM_EMBEDDING_ROWS, DIMENSIONS)),
        2 * np.stack([-direction, direction]),
        prior,
    )

    for step, (texts, labels) in enumerate(examples.batches(steps, batch_size, rng)):
        pooling = _MeanPooling(texts)
        learning_rate = rate * (1 - step / steps)
        errors = (sigmoid(pooling.means(model.row_margins())) - labels) / len(labels)
        row_grads = pooling.shares(errors)
        rows = np.flatnonzero(row_grads)
        output_grad = row_grads[rows] @ model.embeddings[rows]
        model.embeddings[rows] -= np.outer(
            learning_rate * row_grads[rows], model.output[1] - model.output[0]
        )
        # The output layer uses a lower learning rate: every document updates it, while embedding updates are sparse.
        model.output -= 0.01 * learning_rate * np.stack([-output_grad, output_grad])
        model.bias -= 0.01 * learning_rate * errors.sum() * np.array([-1, 1])
    return model


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 32 * 2**20,
) -> QualityModel:
    """Fit a model on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of total text.

    ``labels`` has ``doc_id`` and ``label`` columns, as returned by :func:`lakeward.llm.training.get_training_labels`.
    With no training examples, the model scores every text 0.5.
    """
    return fit_quality_model(sample_examples(docs, labels, max_rows, max_bytes))


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, using the full text as the only input.

    Null and empty texts get the score of the end-of-text token. Duplicate rows get identical scores.
    """
    margins = model.row_margins()
    return with_text_results(
        docs,
        lambda texts: {"score": sigmoid(_MeanPooling(texts).means(margins))},
        "score double",
    )
