"""Jobs that hash, mask, tokenize and restrict access to personal data (PII)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    substring,
    zeroifnull,
)

from lakeward.frames import column, run_concurrently, observe, union_all
from lakeward.functions.numbers import finite_or_null
from lakeward.functions.privacy import digest
from lakeward.operators.protection import (
    AccessPolicy,
    select_columns_for_roles,
    masked,
    protect_columns,
    rekeyed,
    tokenized,
    with_email_pseudonym,
)
from lakeward.operators.skew import lookup_join
from lakeward.operators.tracking import INGEST_STAGE, create_run_log
from lakeward.sinks.catalog import generate_database_location, publish
from lakeward.sinks.lake import store, store_table
from lakeward.sources.tables import read_table
from lakeward.workspace import resolve_lake_dir

# Sensitive columns of the people table that each role can read.
PEOPLE_POLICY = {
    "hr": ("ssn", "salary", "birth_date", "address", "full_name", "notes"),
    "finance": ("salary", "account_code"),
    "support": ("full_name", "email", "phone", "notes"),
}

ANALYST_PROTECTION = {
    "person_id": "token",
    "account_code": "hash",
    "full_name": "mask",
    "phone": "mask",
    "email": "email",
}
ANALYST_COLUMN_RENAMES = {"person_id": "person_token", "email": "pseudonymized_email"}
# Explicit allowlist, so columns added to the people table later are not published.
ANALYST_COLUMNS = (*ANALYST_PROTECTION, "branch", "is_active")

# The test extract samples accounts whose token starts with one of these hex digits (1 in 8).
SAMPLE_TOKEN_DIGITS = ("0", "1")


def hash_columns(spark: SparkSession, data_dir: str, salt: str = "s1") -> DataFrame:
    """Return hashes of each person's id and social security number, plus a salted hash of the latter.

    The default salt is a placeholder. Only a secret salt prevents brute-forcing the numbers.
    """
    return read_table(spark, data_dir, "people").select(
        "person_id",
        digest(col("person_id")).alias("id_digest"),
        digest(col("ssn")).alias("ssn_digest"),
        digest(col("ssn"), salt).alias("ssn_salted"),
    )


def mask_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each person's name, address, notes, phone and postal code, revealing only their lengths."""
    people_df = read_table(spark, data_dir, "people").select(
        "person_id", "branch", "full_name", "address", "notes", "phone", "postal_code"
    )
    people_df = masked(people_df, "full_name", "address", "notes")
    return masked(masked(people_df, "phone", symbol="*"), "postal_code", symbol="#-")


def consistent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each person's name, id, birth date, active flag and update timestamp."""
    token_to_source = {
        "name_token": "full_name",
        "id_token": "person_id",
        "birth_token": "birth_date",
        "active_token": "is_active",
        "updated_token": "updated_at",
    }
    aliased_columns = [
        col(source).alias(name) for name, source in token_to_source.items()
    ]
    return tokenized(
        read_table(spark, data_dir, "people").select("person_id", *aliased_columns),
        *token_to_source,
    )


def email_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's email with a pseudonym that replaces the local part and preserves the domain."""
    return with_email_pseudonym(
        read_table(spark, data_dir, "people").select("person_id", "email"), "email"
    )


def role_projection(
    spark: SparkSession,
    data_dir: str,
    roles: Collection[str] = ("finance", "support", "intern"),
    policy: AccessPolicy = PEOPLE_POLICY,
) -> DataFrame:
    """Select the ``people`` columns that the given roles can access; the rest are pruned from the scan."""
    return select_columns_for_roles(
        read_table(spark, data_dir, "people"), roles, policy
    )


def role_views_publish(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a projection of ``people`` per role in ``role_grants``, plus one for no role, and profile each."""
    output_dir = f"{resolve_lake_dir(spark, lake_dir)}/people_by_role"
    people_df = read_table(spark, data_dir, "people")
    policy = defaultdict(set)
    for grant in read_table(spark, data_dir, "role_grants").distinct().collect():
        policy[grant.role_name].add(grant.column_name)

    def write_and_profile(role: str | None) -> DataFrame:
        roles, name = (
            ([], "no_role")
            if role is None
            else ([role], f"role_{quote(role, safe='')}")
        )
        stored_df = store(
            select_columns_for_roles(people_df, roles, policy, case_sensitive=True),
            f"{output_dir}/{name}",
        )
        column_stats = [
            struct(
                lit(role).cast("string").alias("role_name"),
                lit(column_name).alias("column_name"),
                lit(column_name in policy.get(role, ())).alias("granted"),
                count(column(column_name)).alias("filled"),
            )
            for column_name in stored_df.columns
        ]
        return stored_df.agg(array(*column_stats).alias("columns")).select(
            inline("columns")
        )

    # No dataset is written when the policy leaves no columns accessible.
    roles_with_access = [
        role
        for role in [None, *policy]
        if select_columns_for_roles(
            people_df, [role], policy, case_sensitive=True
        ).columns
    ]
    return union_all(
        run_concurrently(
            spark, [partial(write_and_profile, role) for role in roles_with_access]
        )
    )


def protected_people_release(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    database: str = "curated",
    name: str = "people_release",
) -> DataFrame:
    """Store and publish ``people`` for analysts, with every identifying column protected or dropped."""
    lake_root = resolve_lake_dir(spark, lake_dir)
    with create_run_log(spark, lake_root, "protected_people_release") as log:
        people_df = read_table(spark, data_dir, "people")
        log.lineage(people_df, INGEST_STAGE, {"source": "people"})
        protected_df, observation = observe(
            protect_columns(people_df, ANALYST_PROTECTION).select(*ANALYST_COLUMNS),
            rows=count("*"),
        )
        stored_df = store_table(
            protected_df.withColumnsRenamed(ANALYST_COLUMN_RENAMES),
            f"{lake_root}/{name}",
        )
        log.lineage(
            stored_df,
            "protect",
            {"source": "people", "target": name, "role": "analyst"},
            observation.get["rows"],
        )
        return publish(
            stored_df, name, database, generate_database_location(lake_root, database)
        )


def rotate_salt(
    df: DataFrame,
    name: str,
    plaintext_ids_df: DataFrame,
    old_salt: str,
    new_salt: str,
    path: str,
) -> DataFrame:
    """Rehash column ``name`` with a new salt, write the result to ``path`` and return it.

    The old-to-new hash mapping, the salts and the plaintext ids are never stored.
    """
    return store(rekeyed(df, name, plaintext_ids_df, old_salt, new_salt), path)


def _with_account_token(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    account_column: str,
    *extra_columns: str,
) -> DataFrame:
    df = read_table(spark, data_dir, table_name).select(
        col(account_column).alias("account_token"), *extra_columns
    )
    return tokenized(df, "account_token")


def tokenized_activity(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store people and records with tokenized account ids, then aggregate and join them on the token."""
    output_dir = f"{resolve_lake_dir(spark, lake_dir)}/tokenized"
    people_df = _with_account_token(
        spark, data_dir, "people", "account_code", "person_id", "branch"
    )
    records_df = _with_account_token(
        spark, data_dir, "batch_records", "id", "ts", "value", "category", "is_active"
    )
    people_df, records_df = run_concurrently(
        spark,
        [
            partial(store, people_df, f"{output_dir}/people"),
            partial(store, records_df, f"{output_dir}/records"),
        ],
    )
    activity_df = (
        records_df.filter(col("account_token").isNotNull())
        .groupBy("account_token")
        .agg(
            count("*").alias("records"),
            avg(finite_or_null(col("value"))).alias("mean_value"),
        )
    )
    account_holders_df = people_df.groupBy("account_token").agg(
        count("*").alias("persons"), min_by("branch", "person_id").alias("branch")
    )
    return activity_df.join(account_holders_df, "account_token", "left").withColumn(
        "persons", zeroifnull("persons")
    )


def masked_test_extract(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a masked 1-in-8 sample of people and records for test environments and return the sampled records.

    Sampling by token keeps all rows of an account and selects the same accounts in every table and run.
    """
    output_dir = f"{resolve_lake_dir(spark, lake_dir)}/test_extract"
    is_sampled = substring("account_token", 1, 1).isin(*SAMPLE_TOKEN_DIGITS)
    people_df = _with_account_token(
        spark, data_dir, "people", "account_code", "full_name", "branch"
    )
    records_df = _with_account_token(
        spark, data_dir, "batch_records", "id", "ts", "value", "category"
    )
    people_df, records_df = run_concurrently(
        spark,
        [
            partial(
                store,
                masked(people_df.filter(is_sampled), "full_name"),
                f"{output_dir}/people",
            ),
            partial(
                store,
                masked(records_df.filter(is_sampled), "category"),
                f"{output_dir}/records",
            ),
        ],
    )
    account_lookup_df = (
        people_df.select("account_token").distinct().withColumn("has_person", lit(True))
    )
    return lookup_join(records_df, account_lookup_df, ["account_token"]).withColumn(
        "has_person", isnotnull("has_person")
    )
