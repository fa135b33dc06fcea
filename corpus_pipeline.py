"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the output of the previous stage, and the directory of the input
tables. Every stage except the last returns exactly the columns of ``documents``. Null, empty and very
long texts, as well as empty tables, are handled as documented by each stage's operator. Duplicate rows
count separately until near-deduplication reduces them to one. Ties are broken by id: the highest id
retains a shared line, and the lowest id represents its near-duplicates and sorts first on the packing curve.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from lakeward.llm.line_dedup import build_line_index, dedup_lines
from lakeward.llm.mixing import plan_source_mix, apply_source_mix
from lakeward.llm.near_duplicates import remove_near_duplicates
from lakeward.llm.packing import pack_documents
from lakeward.llm.quality_classifier import train_quality_model, with_quality_score
from lakeward.llm.queries import MIN_QUALITY_SCORE, MIX_PARAMS
from lakeward.llm.training import get_training_labels
from lakeward.sources.tables import read_table
from lakeward.workspace import materialize, materialized

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table in ``sf_dir``."""
    model = train_quality_model(
        docs, get_training_labels(read_table(spark, sf_dir, "labels"), "quality")
    )
    return (
        with_quality_score(docs, model)
        .filter(col("score") >= MIN_QUALITY_SCORE)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each in one. No documents are dropped."""
    deduped_df = dedup_lines(docs, build_line_index(docs))
    is_modified = col("n_dropped") > 0
    updates = {
        "text": when(is_modified, col("kept_text")).otherwise(col("text")),
        "n_chars": when(is_modified, length("kept_text")).otherwise(col("n_chars")),
    }
    return deduped_df.withColumns(updates).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return remove_near_duplicates(docs.select(*DOCUMENT_COLUMNS)).select(
        *DOCUMENT_COLUMNS
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source mix, emitting each zero, one or two times in schedule order."""
    return apply_source_mix(
        docs.select(*DOCUMENT_COLUMNS), plan_source_mix(docs, **MIX_PARAMS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments packed into 2048-token sequences, and return them with their token ids."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized in the shared directory and deleted once the next output is written.
    """
    docs, (*intermediate_stages, final_stage) = read_table(
        spark, sf_dir, "documents"
    ), (stage for _, stage in STAGES)
    with ExitStack() as cleanup_stack:
        for stage in intermediate_stages:
            stage_stack = ExitStack()
            docs = stage_stack.enter_context(materialized(stage(spark, docs, sf_dir)))
            cleanup_stack.close()
            cleanup_stack.push(stage_stack)
        return materialize(final_stage(spark, docs, sf_dir))
