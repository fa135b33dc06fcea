"""Scratch directories and intermediate tables on storage shared by all executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from lakeward import files
from lakeward.frames import observe
from lakeward.session import default_settings

Store = Callable[[DataFrame], DataFrame]

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeward-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path below ``spark.checkpoint.dir``.

    Results read lazily from there, so clearing the folder is left to its retention policy.
    """
    return f"{_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def resolve_lake_dir(spark: SparkSession, lake_dir: str | None) -> str:
    """Return a job's output directory: ``lake_dir`` if given, otherwise a new scratch path."""
    return lake_dir.rstrip("/") if lake_dir else new_scratch_path(spark, "lake")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    The table survives executor loss and gives the planner the actual size instead of an estimate.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "step"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the context exits."""
    path = new_scratch_path(df.sparkSession, "step")
    try:
        yield _write_and_reload(df, path)
    finally:
        files.delete_path(df.sparkSession, path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are all deleted when the context exits.

    Within the context, shuffle files are also cleaned up after each action instead of at a later
    garbage collection, so a multi-step job only needs enough disk space for its largest step.
    """
    with default_settings(spark, {_SHUFFLE_CLEANUP_KEY: "true"}), ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))


def materialize_counting(
    df: DataFrame, count: Column, store: Store = materialize
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and evaluate a count aggregate during the same write."""
    observed_df, observation = observe(df, count=count)
    return store(observed_df), observation.get["count"]
