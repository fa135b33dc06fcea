"""Audits of the privacy risks left after column-level protection. Reports contain no PII values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    posexplode,
    struct,
    substring,
    trim,
    unix_date,
    when,
    year,
)
from pyspark.sql.types import StringType

from lakeward.frames import column, create_local_df, with_column_evaluated_once
from lakeward.functions.privacy import email_domain, pseudonymize_email, is_email, token
from lakeward.functions.text import ascii_lower
from lakeward.operators.graph import find_connected_components
from lakeward.operators.skew import lookup_join
from lakeward.sources.tables import read_table
from lakeward.workspace import materialize

PROTECTED_COLUMNS = ("full_name", "email", "phone", "ssn")
# Shorter values match free text by chance and cause false positives.
MIN_LEAK_LENGTH = 5
MIN_ANONYMITY_GROUP_SIZE = 5

# Regex for each PII type, matched anywhere in a string.
PII_PATTERNS = {
    "email": r"[\w.+-]@[\w-]+\.\w",
    "phone": r"\+\d(?:[ ().-]?\d){6}",
    "ssn": r"\d{3}-\d{2,4}-\d{4}",
}


def clear_text_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed emails that bypass pseudonymization and protected values that appear in notes."""

    def flag_leak(found_in: str, column_name: str, condition: Column) -> Column:
        return when(
            condition,
            struct(
                lit(found_in).alias("found_in"), lit(column_name).alias("leaked_column")
            ),
        )

    email = col("email")
    leaks = [
        flag_leak("pseudonymized_email", "email", (email != "") & ~is_email(email))
    ]
    for name in PROTECTED_COLUMNS:
        value = trim(name)
        is_in_notes = (length(value) >= MIN_LEAK_LENGTH) & col("folded_notes").contains(
            ascii_lower(value)
        )
        leaks.append(
            flag_leak("notes", name, col("folded_notes").isNotNull() & is_in_notes)
        )
    people_df = with_column_evaluated_once(
        read_table(spark, data_dir, "people"), "folded_notes", ascii_lower(col("notes"))
    )
    leaks_df = people_df.select("person_id", explode(array(*leaks)).alias("leak"))
    return leaks_df.filter(col("leak").isNotNull()).select("person_id", "leak.*")


def sensitive_column_scan(
    spark: SparkSession, data_dir: str, table: str = "people"
) -> DataFrame:
    """Find string columns that match PII patterns and report whether the access policy restricts them.

    A column not listed in ``role_grants`` is visible to every role, even if it contains PII.
    """
    df = read_table(spark, data_dir, table)
    string_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    match_counts = [
        count_if(col("text").rlike(pattern)).alias(pii_type)
        for pii_type, pattern in PII_PATTERNS.items()
    ]
    findings_df = (
        df.unpivot([], string_cols, "column_name", "text")
        .groupBy("column_name")
        .agg(count("text").alias("filled"), *match_counts)
        .unpivot(
            ["column_name", "filled"], list(PII_PATTERNS), "looks_like", "matching"
        )
        .filter(col("matching") > 0)
    )
    restricted_df = (
        read_table(spark, data_dir, "role_grants")
        .select("column_name", lit(True).alias("named"))
        .distinct()
    )
    return findings_df.join(restricted_df, "column_name", "left").select(
        "column_name",
        "looks_like",
        "matching",
        "filled",
        isnotnull("named").alias("restricted"),
    )


def pseudonym_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct email addresses whose pseudonyms collide, per domain."""
    people_df, updates_df = (
        read_table(spark, data_dir, name).select("email")
        for name in ("people", "people_updates")
    )
    email = col("email")
    address_count = col("sharing")
    return (
        people_df.union(updates_df)
        .filter(is_email(email))
        .groupBy(pseudonymize_email(email).alias("pseudonym"))
        .agg(count_distinct(email).alias("sharing"))
        .groupBy(email_domain(col("pseudonym")).alias("domain"))
        .agg(
            F.sum(address_count).alias("addresses"),
            count("*").alias("pseudonyms"),
            F.sum(when(address_count > 1, address_count).otherwise(0)).alias(
                "colliding_addresses"
            ),
            F.max(address_count).alias("largest_group"),
        )
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure k-anonymity over postal code, birth date and branch at four generalization levels."""
    postal_code = col("postal_code")
    birth_year = year("birth_date")
    branch = col("branch")
    birth_decade = birth_year - pmod(birth_year, 10)
    suppressed_branch = lit(None).cast("string")
    levels = (
        (postal_code, unix_date("birth_date"), branch),
        (substring(postal_code, 1, 3), birth_year, branch),
        (substring(postal_code, 1, 3), birth_decade, suppressed_branch),
        (substring(postal_code, 1, 1), birth_decade, suppressed_branch),
    )
    quasi_identifiers = [
        struct(
            lit(level_no).alias("level_no"),
            postal_key.alias("area"),
            birth_key.alias("born"),
            branch_key.alias("place"),
        )
        for level_no, (postal_key, birth_key, branch_key) in enumerate(levels, start=1)
    ]
    group_sizes_df = (
        read_table(spark, data_dir, "people")
        .select(inline(array(*quasi_identifiers)))
        .groupBy("level_no", "area", "born", "place")
        .agg(count("*").alias("size"))
    )
    all_levels_df = create_local_df(
        spark, [(level_no,) for level_no in range(1, len(levels) + 1)], "level_no int"
    )
    size = col("size")
    return (
        group_sizes_df.unionByName(all_levels_df, allowMissingColumns=True)
        .groupBy("level_no")
        .agg(
            count(size).alias("group_count"),
            F.min(size).alias("smallest_group"),
            F.max(size).alias("largest_group"),
            count_if(size == 1).alias("unique_people"),
            F.sum(when(size < MIN_ANONYMITY_GROUP_SIZE, size).otherwise(0)).alias(
                "people_at_risk"
            ),
        )
    )


def linked_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people into connected components based on shared email or phone tokens.

    People who share a token are linked to their minimum ``person_id`` rather than pairwise, so a
    placeholder value shared by millions adds only one edge per person.
    """
    people_df = read_table(spark, data_dir, "people")
    contacts_df = people_df.select(
        "person_id", posexplode(array("email", "phone")).alias("kind", "contact")
    )
    tokens_df = materialize(
        contacts_df.filter(col("contact") != "").select(
            "person_id", "kind", token(col("contact")).alias("token")
        )
    )
    shared_tokens_df = materialize(
        tokens_df.groupBy("kind", "token")
        .agg(F.min("person_id").alias("target"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges_df = lookup_join(
        tokens_df, shared_tokens_df, ["kind", "token"], "inner"
    ).select(col("person_id").alias("source"), "target")
    components_df = find_connected_components(
        materialize(edges_df.filter(col("source") != col("target")).distinct())
    )
    return people_df.join(
        components_df, col("person_id") == col("node"), "left"
    ).select(
        "person_id",
        coalesce("label", "person_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
