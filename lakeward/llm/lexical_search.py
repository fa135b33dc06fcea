"""Ranked lexical search with integer BM25 scoring, e.g. to find documents similar to benchmark items.

Each task indexes its documents a few megabytes at a time, producing one shard per batch: a K2-treap over the
term-document matrix, weighted by each term's impact score. The index is a table of these shards. Building it
needs no shuffle, and even the most frequent term's postings are distributed across all shards.

A search broadcasts a size-bounded block of items and scans the shards in place. Each task carries every item's
top-k documents across shards, so later shards are pruned from the start and only the top-k results are shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from lakeward import files
from lakeward.frames import create_local_df, union_all
from lakeward.llm.arrays import (
    slice_by_size,
    offsets_to_row_indices,
    with_memory_release,
    run_offsets,
)
from lakeward.llm.blocks import iter_query_blocks
from lakeward.llm.k2_treap import (
    QueryBatch,
    K2Treap,
    top_k_per_query,
    update_score_thresholds,
    top_k_columns,
)
from lakeward.llm.texts import (
    SLICE_BYTES,
    TextBatch,
    select_docs_with_id,
    map_texts,
    text_bytes,
)
from lakeward.workspace import materialize, new_scratch_path

# A term is a maximal run of ASCII letters, digits and non-ASCII characters.
IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

SHARD_BYTES = 8 * SLICE_BYTES
BLOCK_BYTES = 4 * SLICE_BYTES
RANKING_SCHEMA = "item_id long, rank int, doc_id long, score long"

# A shard's ``terms`` are space-separated, most frequent first. ``counts`` holds their document frequencies.
_SHARD_SCHEMA = "doc_ids binary, terms binary, counts binary, treap binary"
# Written last as a commit marker, so a partially built index can't be opened.
_TOTALS_FILE = "_totals.json"
_PATH_BATCH_SIZE = 2048
_NUM_MERGE_SALTS = 256


@dataclass(frozen=True)
class Bm25Params:
    """The standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization)."""

    k1_tenths: int = 20
    b_percent: int = 50

    def impacts(
        self,
        term_freqs: np.ndarray,
        doc_idx: np.ndarray,
        doc_lengths: np.ndarray,
        totals: CorpusStats,
    ) -> np.ndarray:
        """Return each posting's BM25 term frequency component in millionths. ``doc_idx`` indexes ``doc_lengths``."""
        # Use Python integers because the product overflows 64 bits on a large corpus.
        scaled_lengths = [
            self.b_percent * length * totals.documents // totals.terms
            for length in doc_lengths.tolist()
        ]
        norms = 100 - self.b_percent + np.array(scaled_lengths, np.int64)
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms[doc_idx])
        )


@dataclass(frozen=True)
class CorpusStats:
    """The number of documents with at least one term, and the total number of term occurrences."""

    documents: int
    terms: int

    def weights(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the IDF weight for each document frequency, in thousandths."""
        ratios = (
            (2 * self.documents + 2) / (2 * doc_freq + 1)
            for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )


@dataclass(frozen=True)
class LexicalIndex:
    shards: DataFrame
    totals: CorpusStats


def _count_terms(_: pa.RecordBatch, texts: TextBatch) -> dict:
    starts, _ = texts.word_spans(IS_TERM_BYTE)
    return {
        "documents": [
            np.count_nonzero(np.diff(np.searchsorted(starts, texts.offsets)))
        ],
        "terms": [len(starts)],
    }


def _build_shard(
    rows: pa.RecordBatch, texts: TextBatch, totals: CorpusStats, scoring: Bm25Params
) -> dict:
    """Build a shard with columns sorted by document id, and rows by descending frequency to form a dense band."""
    id_order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    words = texts.take(id_order).lowered().words(IS_TERM_BYTE)
    if not len(words.ids):
        return dict.fromkeys(("doc_ids", "terms", "counts", "treap"), [])
    occurrences = np.sort(offsets_to_row_indices(words.offsets) << 32 | words.ids)
    offsets = run_offsets(occurrences)
    doc_idx, term_idx = np.divmod(occurrences[offsets[:-1]], 1 << 32)
    doc_freqs = np.bincount(term_idx)
    freq_order = np.argsort(-doc_freqs, kind="stable")
    impacts = scoring.impacts(np.diff(offsets), doc_idx, words.counts, totals)
    return {
        "doc_ids": [rows["doc_id"].to_numpy()[id_order].astype("<i8").tobytes()],
        "terms": [b" ".join(words.vocabulary.take(freq_order))],
        "counts": [doc_freqs[freq_order].astype("<i4").tobytes()],
        "treap": [
            K2Treap.build(np.argsort(freq_order)[term_idx], doc_idx, impacts).to_bytes()
        ],
    }


def open_lexical_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Open the index built at ``path`` by this or an earlier run. Searching it doesn't need the source documents."""
    if not files.exists(spark, f"{path}/{_TOTALS_FILE}"):
        raise FileNotFoundError(f"No finished index at {path}")
    totals = CorpusStats(**json.loads(files.read_text(spark, f"{path}/{_TOTALS_FILE}")))
    return LexicalIndex(spark.read.schema(_SHARD_SCHEMA).parquet(path), totals)


def build_lexical_index(
    docs: DataFrame,
    scoring: Bm25Params = Bm25Params(),
    shard_bytes: int = SHARD_BYTES,
    path: str | None = None,
) -> LexicalIndex:
    """Index every term of every document, lowercasing ASCII letters. Scans the input twice.

    The index is written to ``path``, which must not exist yet. It defaults to the session's shared scratch directory.

    Null or empty texts have no terms and never match; long texts are not truncated. Duplicate rows count as
    separate documents, so an id can appear more than once in a ranking. Rows with a null id are dropped.
    """
    texts = select_docs_with_id(docs)
    batch_counts = map_texts(texts, _count_terms, "documents long, terms long")
    totals = CorpusStats(
        *batch_counts.agg(
            *[zeroifnull(F.sum(name)) for name in batch_counts.columns]
        ).first()
    )
    shards = map_texts(
        texts,
        partial(_build_shard, totals=totals, scoring=scoring),
        _SHARD_SCHEMA,
        shard_bytes,
    )
    path = path or new_scratch_path(docs.sparkSession, "lexical-index")
    shards.write.parquet(path)
    files.create_text_file(
        docs.sparkSession, f"{path}/{_TOTALS_FILE}", json.dumps(asdict(totals))
    )
    return open_lexical_index(docs.sparkSession, path)


@dataclass(frozen=True)
class _QueryBlock:
    """Distinct (item, term) pairs sorted by item: item ``item_ids[owner[i]]`` contains ``terms[term[i]]``."""

    item_ids: np.ndarray
    terms: pa.Array
    owner: np.ndarray
    term: np.ndarray

    @staticmethod
    def of(items: pa.Table) -> _QueryBlock:
        words = TextBatch.of(items["text"]).lowered().words(IS_TERM_BYTE)
        item_ids, row_to_item = np.unique(
            items["item_id"].to_numpy(), return_inverse=True
        )
        item_idx, term_idx = np.divmod(
            np.unique(
                row_to_item[offsets_to_row_indices(words.offsets)] << 32 | words.ids
            ),
            1 << 32,
        )
        return _QueryBlock(item_ids, words.vocabulary.to_arrow(), item_idx, term_idx)

    def rows_in(self, shard_terms: pa.Scalar) -> np.ndarray:
        """Return the shard's row index for each of the block's terms, or -1 if the term is absent."""
        shard_vocab = pc.split_pattern(
            pa.array([shard_terms.as_py()], pa.large_binary()), " "
        ).flatten()
        term_idx = pc.index_in(shard_vocab, self.terms).fill_null(-1).to_numpy()
        rows = np.full(len(self.terms), -1)
        rows[term_idx[term_idx >= 0]] = np.flatnonzero(term_idx >= 0)
        return rows


def _build_query_blocks(items: DataFrame, block_bytes: int) -> Iterator[_QueryBlock]:
    texts = (
        items.filter(isnotnull("item_id"))
        .select(col("item_id").cast("long"), text_bytes())
        .distinct()
    )
    # Add a fixed overhead per item, since its results use memory no matter how short its text is.
    return map(
        _QueryBlock.of,
        iter_query_blocks(
            texts, "item_id", zeroifnull(F.length("text")) + 256, block_bytes
        ),
    )


def _get_document_frequencies(shards: DataFrame, block: _QueryBlock) -> np.ndarray:
    """Return the document frequency of each of the block's terms, without reading any treap."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_freqs = np.zeros(len(block.terms), np.int64)
        for batch in batches:
            for terms, counts in zip(batch["terms"], batch["counts"]):
                rows = block.rows_in(terms)
                local_freqs += np.frombuffer(counts.as_buffer(), "<i4")[rows] * (
                    rows >= 0
                )
        yield pa.record_batch(
            {
                "term": np.flatnonzero(local_freqs),
                "holders": local_freqs[local_freqs > 0],
            }
        )

    partial_counts = shards.select("terms", "counts").mapInArrow(
        with_memory_release(count_partition), "term long, holders long"
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(len(block.terms), np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return doc_freqs


def _search_shards(
    batches: Iterator[pa.RecordBatch], block: _QueryBlock, weights: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.ones(len(block.item_ids), np.int64)
    for batch in batches:
        for doc_ids, terms, treap_bytes in zip(
            batch["doc_ids"], batch["terms"], batch["treap"]
        ):
            treap = K2Treap.from_bytes(treap_bytes.as_buffer())
            rows = block.rows_in(terms)[block.term]
            matched_pairs = np.flatnonzero((rows >= 0) & (weights[block.term] > 0))
            offsets = run_offsets(block.owner[matched_pairs])
            candidates = [top_k]
            for chunk in slice_by_size(np.diff(offsets), _PATH_BATCH_SIZE):
                pairs = matched_pairs[offsets[chunk.start] : offsets[chunk.stop]]
                queries = QueryBatch(
                    block.owner[pairs], rows[pairs], weights[block.term[pairs]]
                )
                item_idx, scores, doc_idx = top_k_columns(treap, queries, k, thresholds)
                candidates.append(
                    np.stack(
                        [
                            item_idx,
                            scores,
                            np.frombuffer(doc_ids.as_buffer(), "<i8")[doc_idx],
                        ]
                    )
                )
            top_k = top_k_per_query(np.hstack(candidates), k)
            update_score_thresholds(thresholds, top_k, k)
    yield pa.record_batch(
        {
            "item_id": block.item_ids[top_k[0]],
            "doc_id": top_k[2].copy(),
            "score": top_k[1].copy(),
        }
    )


def _first(candidates: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("score"), "doc_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def search_index(
    index: LexicalIndex, items: DataFrame, k: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the exact top ``k`` documents for each item (integer ``item_id``, ``text``), in ``RANKING_SCHEMA``.

    The score is the sum of IDF weight times impact over the item's distinct terms. Only positive scores are
    returned, and the smaller ``doc_id`` wins ties. Rows that share an id form one item with the union of their
    terms; items with a null id or no terms produce no rows. Only one block of items is held in memory or
    broadcast at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rankings = [create_local_df(items.sparkSession, [], RANKING_SCHEMA)]
    salt = spark_partition_id() % _NUM_MERGE_SALTS
    for block in _build_query_blocks(items, block_bytes):
        if len(block.terms):
            weights = index.totals.weights(
                _get_document_frequencies(index.shards, block)
            )
            search_fn = with_memory_release(
                partial(_search_shards, block=block, weights=weights, k=k)
            )
            candidates = index.shards.drop("counts").mapInArrow(
                search_fn, "item_id long, doc_id long, score long"
            )
            # Use a salted two-stage merge so no task receives an item's results from every partition of a large index.
            merged = _first(
                _first(candidates.withColumn("lane", salt), k, "item_id", "lane"),
                k,
                "item_id",
            )
            rankings.append(materialize(merged.drop("lane")))
    return union_all(rankings)
