"""Column-level data protection. These operators are projections, so they also work on streams."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from lakeward.frames import column, quoted
from lakeward.functions import privacy
from lakeward.operators.skew import lookup_join

# Maps each role to the sensitive columns it can access.
AccessPolicy = Mapping[str, Collection[str]]


def _transform_columns(
    df: DataFrame, names: Sequence[str], transform: Callable[[str], Column]
) -> DataFrame:
    return df.withColumns({name: transform(name) for name in names})


def hashed(df: DataFrame, *names: str, salt: str = "") -> DataFrame:
    """Replace columns with their hashes. Like any literal, the salt is visible in query plans."""
    return _transform_columns(
        df, names, lambda name: privacy.digest(column(name), salt)
    )


def masked(df: DataFrame, *names: str, symbol: str = privacy.DEFAULT_MASK) -> DataFrame:
    """Mask columns, preserving only the length of each value."""
    return _transform_columns(
        df, names, lambda name: privacy.mask(column(name), symbol)
    )


def tokenized(df: DataFrame, *names: str) -> DataFrame:
    """Replace columns with short deterministic tokens, so separately protected tables can still be joined."""

    def to_token(name: str) -> Column:
        data_type = df.select(column(name)).schema[0].dataType
        return privacy.token(privacy.format_token_input(column(name), data_type))

    return _transform_columns(df, names, to_token)


def with_email_pseudonym(
    df: DataFrame,
    name: str,
    new_name: str = "pseudonymized_email",
    keep_malformed: bool = True,
) -> DataFrame:
    """Add a pseudonymized email column. The plaintext column is kept unless ``new_name`` overwrites it."""
    return df.withColumn(
        new_name, privacy.pseudonymize_email(column(name), keep_malformed)
    )


def protect_columns(
    df: DataFrame, methods: Mapping[str, str], salt: str = ""
) -> DataFrame:
    """Protect each named column in place using its method: 'hash', 'token', 'mask', 'email' or 'drop'.

    An unknown method or column raises an error, so a typo cannot leave data in plaintext.
    """
    transforms = {
        "hash": partial(hashed, salt=salt),
        "token": tokenized,
        "mask": masked,
        "email": lambda input_df, name: with_email_pseudonym(
            input_df, name, name, keep_malformed=False
        ),
        "drop": lambda input_df, name: input_df.drop(input_df[quoted(name)]),
    }
    for name, method in methods.items():
        if method not in transforms:
            raise ValueError(
                f"Unknown protection {method!r} for {name}; use one of {list(transforms)}"
            )
        df = transforms[method](df, name)
    return df


def get_visible_columns(
    names: Sequence[str],
    roles: Iterable[str],
    policy: AccessPolicy,
    case_sensitive: bool,
) -> list[str]:
    """Return the column names, in order, that are unrestricted or granted to one of the given roles."""
    normalize = str if case_sensitive else str.lower
    sensitive = {
        normalize(name) for role_columns in policy.values() for name in role_columns
    }
    granted = {normalize(name) for role in roles for name in policy.get(role, ())}
    return [name for name in names if normalize(name) not in sensitive - granted]


def select_columns_for_roles(
    df: DataFrame,
    roles: Iterable[str],
    policy: AccessPolicy,
    case_sensitive: bool | None = None,
) -> DataFrame:
    """Select the columns that the given roles can access. Unknown roles grant nothing.

    ``case_sensitive`` defaults to the session's setting. Spark can still filter on a dropped
    column, so share a materialized copy rather than the returned DataFrame.
    """
    if isinstance(roles, str):
        raise TypeError("roles must be a collection of role names, not one name")
    if case_sensitive is None:
        case_sensitive = (
            df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
        )
    return df.select(
        *map(column, get_visible_columns(df.columns, roles, policy, case_sensitive))
    )


def rekeyed(
    df: DataFrame, name: str, plaintext_ids_df: DataFrame, old_salt: str, new_salt: str
) -> DataFrame:
    """Rotate the salt of a hashed column, using a single-column DataFrame of plaintext ids.

    Adds an ``outcome`` column: 'rekeyed', 'no_id', or 'unknown' for a hash that matches no known id.
    Unknown hashes are set to null so that no value hashed with the old salt remains.
    """
    plaintext_id = column(plaintext_ids_df.columns[0])
    hash_mapping_df = (
        plaintext_ids_df.filter(plaintext_id.isNotNull())
        .distinct()
        .select(
            privacy.digest(plaintext_id, old_salt).alias(name),
            privacy.digest(plaintext_id, new_salt).alias("_rekeyed"),
        )
    )
    outcome = (
        when(col("_rekeyed").isNotNull(), "rekeyed")
        .when(column(name).isNull(), "no_id")
        .otherwise("unknown")
    )
    return (
        lookup_join(df, hash_mapping_df, [name])
        .withColumns({name: col("_rekeyed"), "outcome": outcome})
        .select(*map(column, df.columns), "outcome")
    )
