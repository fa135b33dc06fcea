"""Erasure of personal data that is past its retention period."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, every, isnotnull, lit

from lakeward.frames import run_concurrently, create_local_df, observe
from lakeward.functions.times import utc_midnight
from lakeward.operators.skew import lookup_join
from lakeward.operators.tracking import create_run_log
from lakeward.sinks.lake import store
from lakeward.sources.tables import read_table, get_table_path
from lakeward.workspace import resolve_lake_dir, scratch_tables


def retention_erasure(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    inactive_before: str = "2024-09-01",
) -> DataFrame:
    """Copy ``people`` and ``batch_records`` without expired people's rows; return kept and erased counts.

    A person expires if they are inactive, were last updated before ``inactive_before`` and have no
    row in ``people_updates``. An account's records are erased only if all its holders have expired.
    The output uses the ``data_dir`` layout. The inputs are unchanged until their owner replaces them.
    """
    lake_root = resolve_lake_dir(spark, lake_dir)
    people_df, records_df = (
        read_table(spark, data_dir, name) for name in ("people", "batch_records")
    )
    updated_ids_df = (
        read_table(spark, data_dir, "people_updates").select("person_id").distinct()
    )
    inactive_df = people_df.filter(
        ~col("is_active") & (col("updated_at") < utc_midnight(inactive_before))
    )

    with scratch_tables(spark) as write_scratch, create_run_log(
        spark, lake_root, "retention_erasure"
    ) as run_log:
        expired_ids_df = write_scratch(
            inactive_df.select("person_id").join(
                updated_ids_df, "person_id", "left_anti"
            )
        )
        holders_df = people_df.join(
            expired_ids_df.withColumn("expired", lit(True)), "person_id", "left"
        )
        by_account = holders_df.groupBy(col("account_code").alias("id"))
        closed_accounts_df = write_scratch(
            by_account.agg(every(isnotnull("expired")).alias("closed"))
            .filter("closed")
            .select("id")
        )

        def write_retained_rows(
            name: str, df: DataFrame, erase_keys_df: DataFrame
        ) -> tuple[DataFrame, int, int]:
            retained_df, observation = observe(
                lookup_join(df, erase_keys_df, erase_keys_df.columns, "left_anti"),
                rows=count("*"),
            )
            stored_df = store(
                retained_df.select(*df.columns),
                get_table_path(f"{lake_root}/retained", name),
            )
            return stored_df, observation.get["rows"], df.count()

        erasures = {
            "people": (people_df, expired_ids_df),
            "batch_records": (records_df, closed_accounts_df),
        }
        results = run_concurrently(
            spark,
            [
                partial(write_retained_rows, name, *inputs)
                for name, inputs in erasures.items()
            ],
        )
        report_rows = []
        for name, (stored_df, retained_count, input_count) in zip(
            erasures, results, strict=True
        ):
            run_log.lineage(
                stored_df,
                "erase",
                {"source": name, "target": f"retained/{name}"},
                retained_count,
            )
            report_rows.append((name, retained_count, input_count - retained_count))
    return create_local_df(
        spark, report_rows, "dataset string, kept_rows bigint, erased_rows bigint"
    )
