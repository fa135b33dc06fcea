"""Tables with enforced constraints and opt-in schema evolution."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from lakeward.constraints import violated_constraints
from lakeward.operators.merge import merge_into
from lakeward.operators.skew import get_latest_per_key
from lakeward.plans.upserts import (
    DELIVERY_ORDER,
    MERGE_KEY,
    get_latest_updates,
    get_person_bucket_options,
)
from lakeward.sinks.lake import evolve_table, set_constraints, store_table
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.tables import read_table
from lakeward.workspace import resolve_lake_dir

PERSON_CONSTRAINTS = MappingProxyType(
    {
        "has_id": "person_id IS NOT NULL",
        "has_name": "full_name IS NOT NULL AND full_name <> ''",
        "email_has_one_at": "size(split(email, '@', -1)) = 2 OR email IS NULL",
        "salary_not_negative": "salary >= 0",
        "real_birth_date": "birth_date > DATE '1900-01-01'",
    }
)


def constrained_people_merge(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    constraints: Mapping[str, str] = PERSON_CONSTRAINTS,
) -> DataFrame:
    """Upsert people into a table with enforced constraints, and quarantine invalid rows with their violations.

    Each person's latest valid update is applied. The constraints also apply to later writes to ``valid_people``.
    Returns the valid rows, with an empty ``broken`` array, and the quarantined rows from ``refused_people``, with
    their source ``update_id`` if they have one. Redelivered updates are deduplicated.
    """
    lake_root = resolve_lake_dir(spark, lake_dir)
    people = read_table(spark, data_dir, "people")
    updates = read_table(spark, data_dir, "people_updates")
    violations = violated_constraints(constraints).alias("broken")
    is_valid = size(violations) == 0

    table = SnapshotTable(spark, f"{lake_root}/valid_people")
    table.create_if_absent(
        people.filter(is_valid),
        constraints=dict(constraints),
        **get_person_bucket_options(people),
    )
    set_constraints(spark, table.path, constraints)
    merge_into(table, get_latest_updates(updates.filter(is_valid)), MERGE_KEY)

    rejected_updates = get_latest_per_key(
        updates.filter(~is_valid), ["update_id"], ["batch_no"]
    ).drop("batch_no")
    rejected_df = people.filter(~is_valid).unionByName(
        rejected_updates, allowMissingColumns=True
    )
    rejected_df = store_table(
        rejected_df.select("*", violations), f"{lake_root}/refused_people"
    )
    return rejected_df.unionByName(
        table.read().select("*", violations), allowMissingColumns=True
    )


def evolving_people_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Evolve the people table's schema to include the update columns, then merge updates newer than the stored rows.

    This adds ``update_id`` and ``batch_no``, which are null for people who were never updated. These columns
    allow old batches to be replayed without overwriting newer data.
    """
    people = read_table(spark, data_dir, "people")
    updates = read_table(spark, data_dir, "people_updates")
    table = SnapshotTable(
        spark, f"{resolve_lake_dir(spark, lake_dir)}/versioned_people"
    )
    table.create_if_absent(people, **get_person_bucket_options(people))
    evolve_table(updates, table.path)
    merge_into(
        table, get_latest_updates(updates), MERGE_KEY, only_if_later=DELIVERY_ORDER
    )
    return table.read()
