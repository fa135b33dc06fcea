"""Test the quality and toxicity classifiers on held-out documents. The insults are synthetic nonsense words."""

import copy
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, col

from lakeward.frames import create_local_df
from lakeward.llm import quality_classifier, toxicity
from lakeward.llm.arrays import GOLDEN_RATIO_64, mix64
from lakeward.llm.quality_classifier import (
    fit_quality_model,
    train_quality_model,
    with_quality_score,
)
from lakeward.llm.queries import quality_scores, toxicity_scores
from lakeward.llm.texts import TextBatch
from lakeward.llm.toxicity import (
    fit_toxicity_model,
    tune_language_thresholds,
    train_toxicity_model,
    with_toxicity_flag,
    with_toxicity_score,
)
from lakeward.llm.training import TrainingExamples, sample_examples, get_training_labels
from lakeward.sources.tables import read_table
from tests.comparing import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def make_examples(make_text, count: int, first: int = 0) -> TrainingExamples:
    seeds = range(first, first + count)
    return TrainingExamples(
        [make_text(n, n % 4 == 0).encode() for n in seeds],
        np.array([int(n % 4 == 0) for n in seeds]),
    )


def with_insults(seed: int, toxic: bool, words: int = 60) -> str:
    rng = random.Random(seed)
    tokens = generate_text(seed, words).split()
    for _ in range(2 * toxic):
        tokens.insert(
            rng.randrange(len(tokens)), rng.choice(["Zzyx", "qwop!", "grrkt", "vlurk,"])
        )
    return " ".join(tokens)


def stuttering(seed: int, good: bool) -> str:
    return (
        generate_text(seed, 60)
        if good
        else " ".join(
            word for word in generate_text(seed, 10).split() for _ in range(6)
        )
    )


@pytest.mark.parametrize(
    ("fit", "make"),
    [(fit_quality_model, stuttering), (fit_toxicity_model, with_insults)],
)
def test_model_is_accurate_on_held_out_texts_and_batch_invariant(fit, make):
    model = fit(make_examples(make, 400), min_steps=100)
    held_out = make_examples(make, 200, first=1000)
    scores = model.scores(TextBatch.of(held_out.texts))
    assert ((scores >= 0.5) == held_out.labels).mean() >= 0.98
    unbatched_scores = [
        model.scores(TextBatch.of([text]))[0] for text in held_out.texts[:20]
    ]
    assert unbatched_scores == pytest.approx(scores[:20], abs=1e-5)


def test_detects_insults_at_end_of_long_text():
    model = fit_toxicity_model(make_examples(with_insults, 400), min_steps=100)
    long_text = generate_text(1, 5000)
    clean_score, toxic_score = model.scores(
        TextBatch.of([long_text.encode(), f"{long_text} zzyx and qwop".encode()])
    )
    assert clean_score < 0.5 < toxic_score


def test_training_sample_respects_limits_and_excludes_held_out_labels(spark):
    docs = documents(spark, [(n, f"{n:010}") for n in range(100)])
    labels = get_training_labels(
        create_local_df(
            spark, [(n, (0, 1, None, 7)[n % 4]) for n in range(120)], LABELS_SCHEMA
        ),
        "label",
    )
    sampled_ids = [
        int(text) for text in sample_examples(docs, labels, 1000, 10**6).texts
    ]
    assert sampled_ids == [
        n for n in range(100) if n % 4 < 2 and zlib.crc32(str(n).encode()) % 5
    ]
    assert [
        len(sample_examples(docs, labels, *limits).texts)
        for limits in ((7, 10**6), (1000, 55))
    ] == [7, 5]


@pytest.mark.parametrize(
    ("train", "score"),
    [
        (train_quality_model, with_quality_score),
        (train_toxicity_model, with_toxicity_score),
    ],
)
def test_empty_training_set_gives_neutral_scores_for_edge_case_rows(
    spark, train, score
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    model = train(documents(spark, []), create_local_df(spark, [], LABELS_SCHEMA))
    scored_df = score(add_conflicting_columns(documents(spark, rows)), model)
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0.5] * len(rows), abs=0.02
    )
    assert score(documents(spark, []), model).collect() == []


def test_tuned_thresholds_separate_classes_per_language(spark):
    scores_by_lang = {
        "shy": (0.05, 0.25),
        "loud": (0.7, 0.9),
        "plain": (0.1, 0.9),
        "rare": (0.05, 0.25),
        None: (0.05, 0.25),
    }
    rows = [
        (lang, scores[n % 2], n % 2)
        for lang, scores in scores_by_lang.items()
        for n in range(4 if lang == "rare" else 40)
    ]
    schema = "doc_id long, lang string, score double, label int"
    scored_df = create_local_df(
        spark, [(n, *row) for n, row in enumerate(rows)], schema
    )
    flagged_df = with_toxicity_flag(
        scored_df,
        tune_language_thresholds(scored_df, scored_df.select("doc_id", "label")),
    )
    thresholds = dict(flagged_df.select("lang", "threshold").distinct().collect())
    assert thresholds == {
        "shy": 0.25,
        "loud": 0.71,
        "plain": 0.5,
        "rare": 0.5,
        None: 0.5,
    }
    assert flagged_df.filter(
        "lang IN ('shy', 'loud', 'plain') AND flagged <> (label = 1)"
    ).isEmpty()


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [(quality_scores, "quality", 0.99), (toxicity_scores, "toxic", 0.97)],
)
def test_held_out_accuracy_and_recall_on_sample_data(
    spark, large_sample_dir, query, label, least
):
    labels = read_table(spark, large_sample_dir, "labels")
    held_out_df = (
        query(spark, large_sample_dir).join(labels, "doc_id").filter("held_out")
    )
    assert (
        held_out_df.agg(avg((col("predicted") == col(label)).cast("double"))).first()[0]
        >= least
    )
    assert held_out_df.filter(col(label) == 1).agg(avg("predicted")).first()[0] >= 0.85


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_scores_every_document_in_edge_case_corpus(spark, odd_corpus_dir, query):
    scored_df = query(spark, odd_corpus_dir).filter(col("score").between(0, 1))
    assert rows_of(scored_df.select("doc_id")) == rows_of(
        read_table(spark, odd_corpus_dir, "documents").select("doc_id")
    )


SAMPLE_TEXTS = [
    (text or "").encode()
    for text in [*EDGE_CASE_TEXTS, with_insults(1, True), stuttering(2, False)]
]


def compute_hash_bucket(value: int, bits: int) -> int:
    return value * int(GOLDEN_RATIO_64) % 2**64 >> 64 - bits


def mixed(value: int) -> int:
    return int(mix64(np.array([value], np.uint64))[0])


def plain_quality(model, text: bytes) -> float:
    tokens = text.split()
    vectors = []
    bits = quality_classifier.BUCKET_BITS
    for word, next_word in zip(tokens, [*tokens[1:], None]):
        padded, word_hash = b" " + word + b" ", xxhash.xxh3_64_intdigest(word)
        ngrams = [
            padded[i : i + n]
            for n in quality_classifier.NGRAM_BYTES
            for i in range(len(padded) - n + 1)
        ]
        vectors.append(
            model.embeddings[
                [
                    compute_hash_bucket(key, bits)
                    for key in (word_hash, *map(int.from_bytes, ngrams))
                ]
            ].mean(0)
        )
        bigram_bucket = compute_hash_bucket(
            mixed(word_hash) + xxhash.xxh3_64_intdigest(next_word or b""), bits
        )
        vectors.append(
            model.embeddings[
                {None: 2**bits, word: 2**bits + 1}.get(next_word, bigram_bucket)
            ]
        )
    exp_logits = np.exp(
        model.output @ np.mean(vectors or [model.embeddings[2**bits]], axis=0)
        + model.bias
    )
    return exp_logits[1] / exp_logits.sum()


def plain_toxicity(model, text: bytes) -> float:
    vectors = []
    max_width = max(toxicity.FILTER_WIDTHS)
    for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.lower()):
        stems = [
            int.from_bytes(word[:size].ljust(size, b"\0"))
            for size in toxicity.STEM_BYTES
        ]
        keys = [
            xxhash.xxh3_64_intdigest(word),
            *map(mixed, [xxhash.xxh3_64_intdigest(word), *stems]),
        ]
        vectors.append(
            model.embeddings[
                [compute_hash_bucket(key, toxicity.BUCKET_BITS) for key in keys]
            ].sum(0)
        )
    padded = [*vectors, *[np.zeros(toxicity.DIMENSIONS)] * max_width]
    max_pooled = np.max(
        [
            model.filters @ np.concatenate(padded[i : i + max_width])
            for i in range(len(vectors) + 1)
        ],
        axis=0,
    )
    return 1 / (
        1
        + np.exp(
            -np.maximum(max_pooled + model.filter_bias, 0) @ model.output
            - model.output_bias[0]
        )
    )


@pytest.mark.parametrize(
    ("fit", "make", "plain"),
    [
        (fit_quality_model, stuttering, plain_quality),
        (fit_toxicity_model, with_insults, plain_toxicity),
    ],
)
def test_scores_match_reference_regardless_of_chunk_size(monkeypatch, fit, make, plain):
    model = fit(make_examples(make, 32), min_steps=2)
    expected = pytest.approx([plain(model, text) for text in SAMPLE_TEXTS], abs=1e-5)
    assert model.scores(TextBatch.of(SAMPLE_TEXTS)) == expected
    monkeypatch.setattr(quality_classifier, "SLICE_BYTES", 7)
    monkeypatch.setattr(toxicity, "_POSITIONS_AT_ONCE", 7)
    assert model.scores(TextBatch.of(SAMPLE_TEXTS)) == expected


def test_quality_gradient_is_transpose_of_mean_pooling():
    rng = np.random.default_rng(0)
    pooling = quality_classifier._MeanPooling(TextBatch.of(SAMPLE_TEXTS))
    values = rng.normal(size=quality_classifier._NUM_EMBEDDING_ROWS)
    errors = rng.normal(size=len(SAMPLE_TEXTS))
    assert pooling.means(values) @ errors == pytest.approx(
        values @ pooling.shares(errors)
    )


def test_toxicity_gradient_step_matches_numerical_gradient():
    examples = make_examples(with_insults, 16)
    initial_model = fit_toxicity_model(examples, min_steps=1)
    updated_model = copy.deepcopy(initial_model)
    toxicity._gradient_step(
        updated_model, TextBatch.of(examples.texts), examples.labels, rate=1.0
    )

    def compute_loss(name: str, index: int, epsilon: float) -> float:
        model = copy.deepcopy(initial_model)
        getattr(model, name).flat[index] += epsilon
        scores = np.array([plain_toxicity(model, text) for text in examples.texts])
        return -np.log(np.where(examples.labels, scores, 1 - scores)).mean()

    for name, values in vars(initial_model).items():
        gradient = (values - getattr(updated_model, name)).ravel()
        index = np.abs(gradient).argmax()
        assert (
            compute_loss(name, index, 1e-4) - compute_loss(name, index, -1e-4)
        ) / 2e-4 == pytest.approx(gradient[index], rel=0.02)


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_training_uses_every_example(monkeypatch, fit):
    examples = make_examples(with_insults, 100)
    seen = set()
    original_batches = TrainingExamples.batches

    def record_batches(*args):
        for texts, labels in original_batches(*args):
            seen.update(texts)
            yield texts, labels

    monkeypatch.setattr(TrainingExamples, "batches", record_batches)
    fit(examples, min_steps=1)
    assert seen == set(examples.texts)
