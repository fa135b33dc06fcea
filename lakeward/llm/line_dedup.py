"""Cross-document line deduplication using a sharded minimal perfect hash.

Only line hashes are shuffled for counting, and sufficiently frequent lines are indexed. In each shard,
a perfect hash maps a line to a slot in flat arrays of fingerprints, document counts and keepers (the id
of the document that retains the line), using about 21 bytes per line regardless of its length. Documents
then probe these arrays. The fingerprint rejects unindexed lines that map to the same slot.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lakeward.frames import observe
from lakeward.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    run_start_mask,
)
from lakeward.llm.perfect_hash import PerfectHash
from lakeward.llm.texts import (
    TextBatch,
    select_docs_with_id,
    map_texts,
    with_text_results,
)
from lakeward.operators.skew import lookup_join
from lakeward.workspace import materialize, materialized

LINES_PER_SHARD = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20
PROBES_PER_TASK = 1_000_000

_ARRAY_DTYPES = {
    "bits": "<u8",
    "level_words": "<i8",
    "fingerprints": "<i8",
    "counts": "<u4",
    "keepers": "<i8",
}
_SHARD_SCHEMA = "shard long, probes long, " + ", ".join(
    f"{name} binary" for name in _ARRAY_DTYPES
)
_KEY_SCHEMA = "doc_id long, line_hash long, fingerprint long"
_RESULT_SCHEMA = "n_lines long, n_dropped long, kept_text string"


@dataclass(frozen=True)
class LineIndex:
    """``shards`` is materialized with one row of arrays per shard; a line's shard is ``line_hash mod n_shards``."""

    shards: DataFrame
    n_shards: int
    min_length: int
    min_documents: int


class _LineBatch:
    """The lines of a text batch, with 128-bit hashes for those whose key meets the minimum length."""

    def __init__(self, texts: TextBatch, min_length: int):
        lines_per_text = [text.split(b"\n") for text in texts]
        self.lines = [line for lines in lines_per_text for line in lines]
        self.offsets = lengths_to_offsets(list(map(len, lines_per_text)))
        keys = [line.strip().lower() for line in self.lines]
        eligible = [
            i
            for i, key in enumerate(keys)
            if len(key) >= min_length * 4 or _count_code_points(key) >= min_length
        ]
        digests = np.frombuffer(
            b"".join([xxhash.xxh3_128_digest(keys[i]) for i in eligible]), "<i8"
        )
        self.keyed = np.array(eligible, np.int64)
        self.text = offsets_to_row_indices(self.offsets)[self.keyed]
        self.hashes = digests[::2]
        self.fingerprints = digests[1::2]

    def without(self, drop_mask: np.ndarray) -> dict[str, object]:
        """Return the result columns for each text after removing the hashed lines flagged in ``drop_mask``."""
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[self.keyed[drop_mask]] = False
        spans = zip(self.offsets.tolist(), self.offsets[1:].tolist())
        joined = [
            b"\n".join(
                [line for line, keep in zip(self.lines[a:b], keep_mask[a:b]) if keep]
            )
            for a, b in spans
        ]
        return {
            "n_lines": np.diff(self.offsets),
            "n_dropped": np.bincount(self.text[drop_mask], minlength=len(joined)),
            "kept_text": pa.array(joined, pa.binary()).view(pa.string()),
        }


def _count_code_points(key: bytes) -> int:
    return len(key.decode(errors="replace"))


def _extract_line_keys(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row per distinct line key in each document."""

    def get_distinct_keys(
        rows: pa.RecordBatch, texts: TextBatch
    ) -> dict[str, np.ndarray]:
        lines = _LineBatch(texts, min_length)
        order = np.lexsort((lines.fingerprints, lines.hashes, lines.text))
        first_idx = order[
            run_start_mask(
                lines.text[order], lines.hashes[order], lines.fingerprints[order]
            )
        ]
        ids = rows["doc_id"].to_numpy()[lines.text[first_idx]]
        return {
            "doc_id": ids,
            "line_hash": lines.hashes[first_idx],
            "fingerprint": lines.fingerprints[first_idx],
        }

    return map_texts(select_docs_with_id(docs), get_distinct_keys, _KEY_SCHEMA)


def build_line_index(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    shard_lines: int = LINES_PER_SHARD,
) -> LineIndex:
    """Index the line keys of at least ``min_length`` code points that occur in at least ``min_documents`` rows.

    A line's key is the line with surrounding whitespace stripped and ASCII letters lowercased. Counts are
    pre-aggregated within each task, so a line that occurs in every document does not cause skew.
    """
    counts = _extract_line_keys(docs, min_length).groupBy("line_hash", "fingerprint")
    counts = counts.agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    is_frequent = col("documents") >= min_documents
    counts, observation = observe(
        counts,
        lines=count_if(is_frequent),
        rare=F.sum(when(~is_frequent, col("documents"))),
    )
    with materialized(counts.filter(is_frequent)) as frequent_lines:
        n_shards = max(1, -(-observation.get["lines"] // shard_lines))
        rare_probes = (observation.get["rare"] or 0) // n_shards

        def build_shard(group: pa.Table) -> pa.Table:
            hashes, fingerprints, doc_counts, keepers = (
                group[name].to_numpy() for name in group.column_names[:4]
            )
            perfect_hash = PerfectHash.of(hashes, fingerprints)
            order = np.argsort(perfect_hash.numbers(hashes, fingerprints))
            counts = np.minimum(doc_counts[order], 2**32 - 1)
            arrays = (
                perfect_hash.bits,
                perfect_hash.level_words,
                fingerprints[order],
                counts,
                keepers[order],
            )
            serialized = {
                name: [array.astype(dtype).tobytes()]
                for (name, dtype), array in zip(_ARRAY_DTYPES.items(), arrays)
            }
            return pa.table(
                {
                    "shard": group["shard"][:1],
                    "probes": [int(doc_counts.sum()) + rare_probes],
                    **serialized,
                }
            )

        sharded = frequent_lines.withColumn("shard", pmod("line_hash", lit(n_shards)))
        shards = materialize(
            sharded.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)
        )
    return LineIndex(shards, n_shards, min_length, min_documents)


def _load_shard_lookup(
    shard: Mapping[str, bytes], min_documents: int
) -> Callable[..., np.ndarray]:
    """Deserialize a shard and return a vectorized predicate for whether a document should drop a line."""
    bits, level_words, stored_fingerprints, counts, keepers = (
        np.frombuffer(shard[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
    )
    perfect_hash = PerfectHash(bits, level_words)

    def should_drop(
        hashes: np.ndarray, fingerprints: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        slots = perfect_hash.numbers(hashes, fingerprints)
        is_indexed = (slots >= 0) & (stored_fingerprints[slots] == fingerprints)
        return (
            is_indexed & (counts[slots] >= min_documents) & (keepers[slots] != doc_ids)
        )

    return should_drop


def _probe_with_broadcast(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Deduplicate lines by broadcasting the index, which avoids shuffling the documents."""
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards
    min_length = index.min_length
    min_documents = index.min_documents
    lookup_cache: dict[int, Callable[..., np.ndarray]] = {}

    def dedup_batch(texts: TextBatch, doc_ids: pa.Array) -> Mapping[str, Iterable]:
        if not lookup_cache:
            lookup_cache.update(
                {
                    shard["shard"]: _load_shard_lookup(shard, min_documents)
                    for shard in broadcast_shards.value
                }
            )
        lines = _LineBatch(texts, min_length)
        ids = doc_ids.to_numpy()[lines.text]
        shard_ids = lines.hashes % n_shards
        drop_mask = np.zeros(len(lines.text), bool)
        order = np.argsort(shard_ids)
        for probes in np.split(order, run_offsets(shard_ids[order])[1:-1]):
            if len(probes) and (should_drop := lookup_cache.get(shard_ids[probes[0]])):
                drop_mask[probes] = should_drop(
                    lines.hashes[probes], lines.fingerprints[probes], ids[probes]
                )
        return lines.without(drop_mask)

    return with_text_results(
        docs, dedup_batch, _RESULT_SCHEMA, col("doc_id").cast("long")
    )


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, probes_per_task: int
) -> DataFrame:
    """Shuffle line keys to their shards and join the matches back. Shards are salted and replicated by probe count."""
    min_length = index.min_length
    min_documents = index.min_documents
    shards = index.shards.withColumn("lanes", ceil(col("probes") / probes_per_task))
    keys = _extract_line_keys(docs, min_length).withColumn(
        "shard", pmod("line_hash", lit(index.n_shards))
    )
    probes = lookup_join(
        keys, materialize(shards.select("shard", "lanes")), ["shard"], "inner"
    )
    probes = probes.withColumn("lane", pmod(xxhash64("doc_id"), "lanes"))
    replicas = shards.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))

    def probe_shard(probe_rows: pa.Table, shard: pa.Table) -> pa.Table:
        columns = (
            probe_rows[name].to_numpy()
            for name in ("line_hash", "fingerprint", "doc_id")
        )
        return probe_rows.select(["doc_id", "fingerprint"]).filter(
            _load_shard_lookup(shard.to_pylist()[0], min_documents)(*columns)
        )

    def dedup_batch(texts: TextBatch, drop_lists: pa.Array) -> Mapping[str, Iterable]:
        lines = _LineBatch(texts, min_length)
        drop_sets = [set(fingerprints or ()) for fingerprints in drop_lists.to_pylist()]
        pairs = zip(lines.text.tolist(), lines.fingerprints.tolist())
        return lines.without(
            np.array(
                [fingerprint in drop_sets[text_idx] for text_idx, fingerprint in pairs],
                bool,
            )
        )

    temp_col = f"doomed_{uuid.uuid4().hex}"
    cogrouped = probes.groupBy("shard", "lane").cogroup(
        replicas.groupBy("shard", "lane")
    )
    drops_by_doc = cogrouped.applyInArrow(
        probe_shard, "doc_id long, fingerprint long"
    ).groupBy("doc_id")
    joined = docs.join(
        drops_by_doc.agg(collect_set("fingerprint").alias(temp_col)), "doc_id", "left"
    )
    return with_text_results(
        joined.select(docs["*"], temp_col), dedup_batch, _RESULT_SCHEMA, col(temp_col)
    ).drop(temp_col)


def dedup_lines(
    docs: DataFrame,
    index: LineIndex,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    probes_per_task: int = PROBES_PER_TASK,
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, which is the text with indexed lines removed.

    Of the documents containing a line, the one with the highest id retains it, in every row with that id.
    Duplicate rows count as separate documents towards ``min_documents``. A null or empty text counts as one
    empty line, and a text whose lines are all removed becomes empty. Rows with a null id are dropped.

    An index of up to ``max_broadcast_bytes`` is broadcast; a larger one is probed with a shuffle.
    Both strategies return the same rows.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    index_bytes = (
        index.shards.agg(
            F.sum(sum(length(name).cast("long") for name in _ARRAY_DTYPES))
        ).first()[0]
        or 0
    )
    if index_bytes <= max_broadcast_bytes:
        return _probe_with_broadcast(docs, index)
    return _probe_with_shuffle(docs, index, probes_per_task)
